"""Rows made up for the tests of the text jobs."""

import random

from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                     StructField("lang", StringType()), StructField("source", StringType()),
                     StructField("n_chars", LongType())])


def prose(seed, n, vocabulary=400):
    pick = random.Random(seed)
    return " ".join(f"{pick.choice('bdfglmnprst')}{pick.choice('aeiou')}{pick.randrange(vocabulary)}" for _ in range(n))


#: Null, empty, blank, one word, only symbols, accents, line ends of every kind and a long text.
ODD_TEXTS = [None, "", " \n\t ", "one", "?!", "Élan ñu ßo 你好 🙂", "a\r\nb\x0bc\x0cd", prose(9, 30_000), "one", None]


def documents(spark, texts, **columns):
    rows = [(i, t, columns.get("lang"), columns.get("source", "src0"), None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
