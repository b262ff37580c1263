"""Packed columns come back exactly, and versions of a flight are moved packed."""

import re

from pyspark.sql import functions as F

from tarmac.functions.packing import pack, unpack
from tarmac.operators.deliveries import version_changes

# Texts made up for the test, with the characters that packing itself uses.
ODD = [None, "", "NA", "\x1f", "\x1e", "\x1e0", "\x1e1", "\x1f\x1e\x1f", "\x1e\x1e1", " é\n", "\x00"]


def odd_rows(spark):
    rows = [(i, a, b, n) for i, (a, b, n) in enumerate((a, b, n) for a in ODD for b in ODD for n in (None, 0, -5))]
    return spark.createDataFrame(rows, "id long, a string, b string, n int")


def test_packed_columns_come_back(spark):
    rows = odd_rows(spark)
    packed = rows.select(pack(rows.schema.fields).alias("t"))
    assert packed.distinct().count() == rows.count()
    back = packed.select(*[c.alias(name) for name, c in unpack(F.col("t"), rows.schema.fields).items()])
    assert back.schema.simpleString() == rows.schema.simpleString()
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(rows.collect(), key=lambda r: r.id)


def test_bytes_that_are_no_characters_come_back(spark):
    rows = spark.sql("SELECT CAST(X'FF1FC3' AS STRING) AS a, CAST(X'80' AS STRING) AS b")
    back = rows.select(pack(rows.schema.fields).alias("t")).select(*[F.hex(c.cast("binary")) for c in unpack(F.col("t"), rows.schema.fields).values()])
    assert tuple(back.first()) == ("FF1FC3", "80")


def test_a_change_between_null_and_empty_is_told(spark):
    rows = spark.createDataFrame([("k", "f1", 1, 1, None, 7), ("k", "f2", 2, 1, "", 7)], "key string, file string, landed int, line int, a string, n int")
    assert [tuple(r) for r in version_changes(rows, ["key"], "file", "landed", "line", ["a", "n"]).collect()] == [("f2", 1, "a", "f1", None, "")]


def test_versions_are_moved_packed(spark):
    names = [f"c{i}" for i in range(20)]
    rows = spark.range(100).select("id", F.lit("f").alias("file"), F.lit(1).alias("landed"), F.lit(1).alias("line"), *[F.col("id").cast("string").alias(c) for c in names])
    plan = version_changes(rows, ["id"], "file", "landed", "line", names)._jdf.queryExecution().optimizedPlan()
    found = re.search(r"max\((?:named_)?struct\(([^\n]*)", plan.toString())
    assert found and "array(" not in found[1] and "concat_ws" in plan.toString()
