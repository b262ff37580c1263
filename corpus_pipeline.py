"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept and returns those that it keeps, with the
columns of ``documents``; the last returns token ids.  ``run`` writes every stage as Parquet below
the session's checkpoint folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import decontamination, language_id, ngram_join, secrets, sentencepiece
from tarmac.llm.rows import keyed, pick, unpacked
from tarmac.sources.storage import scratch_path
from tarmac.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts in no language that the labels of ``docs`` teach; without labels, the former only."""
    return language_id.in_known_language(docs, language_id.train_on_documents(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of equal and near-equal ones; rows that repeat both id and text count as one."""
    found = ngram_join.similar_texts(keyed(docs))
    kept = found.where("class_id is null or doc_id = class_id").select("doc_id")
    return unpacked(pick(docs, kept, "left_semi").dropDuplicates(["key"]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of ``benchmark``."""
    hits = decontamination.benchmark_hits(keyed(docs), read_table(spark, sf_dir, "benchmark"))
    return unpacked(pick(docs, hits.where("contaminated").select("doc_id"), "left_anti"))


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials; every document stays."""
    clean = secrets.without_secrets(docs, secrets.learn(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return sentencepiece.encode(docs)


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secret scans", masked_secrets),
    ("SentencePiece encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
