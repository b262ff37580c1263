import os

from pyspark.sql import functions as F

from tarmac.llm.language_id import document_languages, languages, train
from tests.llm.corpus import ODD_TEXTS, documents


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "n_chars")
    found = document_languages(spark, folder).join(truth, "doc_id").where("held_out and n_chars > 40").collect()
    right = sum(r.lang == r.lang_pred for r in found)
    assert len(found) > 250 and right >= 0.97 * len(found), f"{right} of {len(found)}"
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(spark):
    learnt = documents(spark, ["the cat and the hat"] * 3).withColumn("lang", F.lit("en")).union(
        documents(spark, ["le chat et la souris"] * 3).withColumn("lang", F.lit("fr")))
    docs = documents(spark, ODD_TEXTS).withColumn("score", F.lit("own column"))
    found = {r.doc_id: r.lang_pred for r in languages(docs, train(learnt)).collect()}
    assert [found[i] == "und" for i in range(len(ODD_TEXTS))] == [not any(c.isalpha() for c in t or "") for t in ODD_TEXTS]


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["some text"])
    assert train(docs) is None
    assert [(r.lang_pred, r.score) for r in languages(docs, None).collect()] == [("und", 0.0)]
    assert languages(docs.limit(0), None).count() == 0
