"""The number rule and the missing-value spelling."""

from pyspark.sql import functions as F

from tarmac.functions.numbers import number_rule
from tarmac.operators.cleaning import cast_by_role, sentinel_to_null


def test_number_rule_reads_trimmed_finite_decimals(spark):
    # Made-up cell values for the test, including deliberately malformed numbers.
    values = ["12", " 12", "12 ", "7.5", "-3.0", "1e2", "-2.9", "NA", "na", "", "-", "x", "N/A",
              "NULL", "?", "Infinity", "NaN", "1e400", "3000000000", "-2147483648.5", None, "+4", ".5"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(number_rule(F.col("v"))).collect()]
    want = [12, 12, 12, 7, -3, 100, -2, None, None, None, None, None, None,
            None, None, None, None, None, None, -2147483648, None, 4, 0]
    assert got == want


def test_number_rule_passes_integers_through(spark):
    df = spark.createDataFrame([(5,), (None,)], "v int")
    assert [r[0] for r in df.select(number_rule(F.col("v"), df.schema["v"].dataType)).collect()] == [5, None]


def test_sentinel_is_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([("NA", 1), ("na", 2), ("SNA", 3), (" NA", 4), (None, 5)], "s string, n int")
    got = [r[0] for r in sentinel_to_null(df).orderBy("n").collect()]
    assert got == [None, "na", "SNA", " NA", None]


def test_cast_by_role_keeps_airport_text(spark):
    df = spark.createDataFrame([("1", "12.7", "NA", "ab "), ("2", "x", "XH7", "NA")],
                               "id string, a string, o string, d string")
    rows = cast_by_role(df, ["a"], ["o", "d"], keep=["id"]).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("1", 12, None, "ab "), ("2", None, "XH7", None)]
