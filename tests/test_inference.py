"""Types inferred from text, per group and merged."""

import pytest
from pyspark.sql import functions as F

from tarmac.operators.inference import TYPES, cast_inferred, column_levels, merged_levels, type_level, type_name

VALUES = {
    "int": ["0", "-7", "+12", " 12 ", "007", "2147483647", "-2147483648", "0" * 40 + "5"],
    "bigint": ["2147483648", "-2147483649", "9223372036854775807"],
    "double": ["1.5", ".5", "5.", "1e2", "-3.0E-2", "9223372036854775808", "1" * 300],
    "string": ["", " ", "NA", "1e999", "nan", "Infinity", "1,5", "0x1", "1 2", "--1", "5d", "1_0", "٣", "2018-01-01", "7\n"],
}


def test_each_value_has_its_narrowest_type(spark):
    rows = spark.createDataFrame([(v, t) for t, values in VALUES.items() for v in values], "v string, want string")
    assert rows.where(F.get(F.array(*map(F.lit, TYPES)), type_level(F.col("v"))) != F.col("want")).collect() == []


def test_types_merge_and_missing_counts_as_text(spark):
    rows = spark.createDataFrame([
        ("f1", "1", "NA", None), ("f1", "2", "3", None), ("f2", "3000000000", "4", "NA"), ("f2", None, "5.5", "NA"), ("f3", None, "6", " NA")],
        "file string, a string, b string, c string")
    levels = column_levels(rows, ["a", "b", "c"], by=["file"])
    per_file = {(r.file, r.column_name): (r.t, r.v) for r in levels.select("file", "column_name", type_name(F.col("level")).alias("t"), type_name(F.col("value_level")).alias("v")).collect()}
    assert per_file == {("f1", "a"): ("int", "int"), ("f1", "b"): ("string", "int"), ("f1", "c"): ("string", "string"),
                        ("f2", "a"): ("bigint", "bigint"), ("f2", "b"): ("double", "double"), ("f2", "c"): ("string", "string"),
                        ("f3", "a"): ("string", "string"), ("f3", "b"): ("int", "int"), ("f3", "c"): ("string", "string")}
    merged = {r.column_name: (r.level, r.value_level) for r in merged_levels(levels).collect()}
    assert merged == {"a": (1, 1), "b": (3, 2), "c": (3, 3)}
    typed = cast_inferred(rows, {"a": "bigint", "b": "double"})
    assert dict(typed.dtypes) == {"file": "string", "a": "bigint", "b": "double", "c": "string"}
    assert [tuple(r) for r in typed.orderBy("file", "a").collect()] == [
        ("f1", 1, None, None), ("f1", 2, 3.0, None), ("f2", None, 5.5, "NA"), ("f2", 3_000_000_000, 4.0, "NA"), ("f3", None, 6.0, " NA")]


def test_scan_writes_one_typed_table(spark, small, scratch):
    from tarmac.plans.drop_folder import csv_scan, good_rows

    types = {r.column_name: r.value_type for r in csv_scan(spark, small, f"{scratch}/typed").collect()}
    written = spark.read.parquet(f"{scratch}/typed")
    assert {c: t for c, t in written.dtypes if c in types} == types and "double" not in (types["Year"], types["Origin"])
    assert written.count() == good_rows(spark, small).count()


@pytest.mark.parametrize("given", [[], [(None,)]])
def test_nothing_known_is_text(spark, given):
    levels = column_levels(spark.createDataFrame(given, "a string"), ["a"])
    assert [r.t for r in levels.select(type_name(F.col("level")).alias("t")).collect()] == ["string"]
