import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import ODD_TEXTS, documents, prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_stages_take_effect(spark, tmp_path):
    base, passage = prose(1, 200), prose(2, 30)
    # The credential is made up for the test.
    texts = [*ODD_TEXTS, base, base, base + " end", prose(3, 50) + " " + passage, prose(4, 60), 'token = "0123456789abcdef0123456789abcdef" ' + prose(5, 40)]
    docs = documents(spark, texts, lang="xx").withColumn("key", F.lit(1)).withColumn("row", F.lit("own column"))
    folder = str(tmp_path)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        seen[name] = {r.doc_id: r for r in docs.collect()}
    n = len(ODD_TEXTS)
    lettered = {i for i, t in enumerate(texts) if any(c.isalpha() for c in t or "")}
    assert set(seen["language ID"]) == lettered
    unique = set(seen["n-gram Jaccard join"])
    assert len(unique & {n, n + 1, n + 2}) == 1 and len(unique & {3, 8}) == 1 and len(lettered) - len(unique) == 3
    assert set(seen["benchmark decontamination"]) == unique - {n + 3}
    masked = seen["secret scans"]
    assert set(masked) == unique - {n + 3} and masked[n + 5].text.startswith("[SECRET]") and masked[n + 5].n_chars == len(masked[n + 5].text)
    assert set(seen["SentencePiece encoding"]) == set(masked) and all(r.round_trip for r in seen["SentencePiece encoding"].values())


def test_whole_run(spark, small):
    out = corpus_pipeline.run(spark, small)
    rows = out.count()
    assert 100 < rows < 200 and out.where("not round_trip").count() == 0
