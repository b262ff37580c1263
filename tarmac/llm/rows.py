"""Picking rows of a documents table by what an operator found for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` only, the id replaced by a hash of both: ids may be null or repeat with other texts."""
    return docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")


def pick(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs``, all columns, whose key is (``left_semi``) or is not (``left_anti``) in
    ``keys``, a column of ids made by ``keyed``."""
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    return rows.join(keys.toDF("key"), "key", how)


def unpacked(rows: DataFrame) -> DataFrame:
    return rows.select("row.*")
