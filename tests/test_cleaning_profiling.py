"""Edge cases of the cleaning and profiling operators on rows built here."""

import pytest
from pyspark.sql import functions as F

from tarmac.operators import cleaning, profiling
from tarmac.operators.imputation import (column_stats, fill_means, fill_values_from_row,
                                         sparse_columns)


def test_labelled_rows_after_typing(spark):
    df = spark.createDataFrame([("5",), ("NA",), (None,), ("x",), ("7.5",)], "y string")
    typed = cleaning.cast_by_role(df, ["y"], [])
    assert sorted(r.y for r in cleaning.labelled_rows(typed, "y").collect()) == [5, 7]


def test_sparse_threshold_is_exact(spark):
    def share(nulls, n):
        rows = [(None,)] * nulls + [(1,)] * (n - nulls)
        stats = column_stats(spark.createDataFrame(rows, "c int"), ["c"]).collect()[0]
        return sparse_columns(stats, ["c"])
    assert share(7, 10) == []
    assert share(8, 10) == ["c"]
    assert share(63, 90) == []


def test_mean_fill_truncates_toward_zero(spark):
    for values, fill in (([1, 2, 2, None], 1), ([-1, -2, -2, None], -1)):
        df = spark.createDataFrame([(v,) for v in values], "c int")
        fills = fill_values_from_row(column_stats(df, ["c"]).collect()[0], ["c"])
        assert fills == {"c": fill}
        out = [r.c for r in fill_means(df, ["c"], fills).collect()]
        assert out[-1] == fill


def test_fill_constant(spark):
    df = spark.createDataFrame([("a",), (None,)], "c string")
    assert [r.c for r in cleaning.fill_constant(df, "0", ["c"]).collect()] == ["a", "0"]


def test_distinct_counts_count_null_once(spark):
    df = spark.createDataFrame([(5, None, 5), (5, None, None)], "a int, b int, c int")
    freq = profiling.value_frequencies(df, ["a", "b", "c"])
    got = {r.column_name: r.n_distinct for r in profiling.distinct_counts(freq, ["a", "b", "c"]).collect()}
    assert got == {"a": 1, "b": 1, "c": 2}


def test_distinct_counts_of_empty_table(spark):
    df = spark.createDataFrame([], "a int")
    freq = profiling.value_frequencies(df, ["a"])
    assert [tuple(r) for r in profiling.distinct_counts(freq, ["a"]).collect()] == [("a", 0)]


def test_column_profile_kinds(spark):
    rows = [(1, i % 2, i % 10, i % 11) for i in range(44)]
    df = spark.createDataFrame(rows, "one int, two int, ten int, eleven int")
    prof = profiling.column_profile(df, df.columns, 10).collect()
    kinds = {r.column_name: r.kind for r in prof}
    counts = {c: sum(1 for r in prof if r.column_name == c) for c in df.columns}
    assert kinds == {"one": "constant", "two": "listed", "ten": "listed", "eleven": "top"}
    assert counts == {"one": 1, "two": 2, "ten": 10, "eleven": 10}


def test_top_values_tie_order_puts_null_first(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",)], "v string")
    top = profiling.top_values(profiling.value_frequencies(df, ["v"]), 10).orderBy("rank").collect()
    assert [(r.rank, r.value, r["count"]) for r in top] == [(1, "b", 2), (2, None, 1), (3, "a", 1)]


def test_correlation_is_null_for_constant_column(spark):
    df = spark.createDataFrame([(1, 1, 7), (2, 2, 7), (3, 3, 7), (None, 10, 7)], "x int, y int, k int")
    got = {r.column_name: r.correlation for r in profiling.label_correlation(df, ["x", "k", "y"], "y").collect()}
    assert got["x"] == pytest.approx(1.0)
    assert got["k"] is None
    assert got["y"] == 1.0


def test_rows_with_missing(spark):
    df = spark.createDataFrame([("NA", 1), ("na", 2), ("a", None)], "s string, n int")
    r = profiling.rows_with_missing(df).collect()[0]
    assert (r.n_rows, r.n_rows_with_missing, r.has_missing) == (3, 2, True)


def test_align_union(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "a int, b string")
    b = spark.createDataFrame([("y", 2, 9)], "b string, a int, c int")
    out = cleaning.align_union(a, b)
    assert out.columns == ["a", "b"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x"), (1, "x"), (2, "y")]
    short = spark.createDataFrame([(3,)], "a int")
    with pytest.raises(ValueError):
        cleaning.align_union(a, short)
    assert sorted(tuple(r) for r in cleaning.align_union(a, short, allow_missing=True).collect())[-1] == (3, None)


def test_summary_stats_single_value_has_null_stddev(spark):
    df = spark.createDataFrame([(4,), (None,)], "c int")
    r = profiling.summary_stats(df, ["c"]).collect()[0]
    assert (r["count"], r.mean, r.stddev, r.min, r.max) == (1, 4.0, None, 4, 4)


def test_approx_quantiles_within_rank_error(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).cast("int").alias("v"))
    out = {r.probability: r.value for r in
           profiling.approx_quantiles(F.col("v"), [0.1, 0.5, 0.99], df).collect()}
    for p, v in out.items():
        assert abs((v + 1) - p * 5000) <= 0.001 * 5000 + 1


def test_approx_quantiles_of_nothing(spark):
    df = spark.createDataFrame([(None,)], "v int")
    out = profiling.approx_quantiles(F.col("v"), [0.5], df).collect()
    assert [tuple(r) for r in out] == [(0.5, None)]


def test_drop_constant_counts_null_as_a_value(spark):
    df = spark.createDataFrame([(5, None, 5), (5, None, None)], "a int, b int, c int")
    out, dropped = cleaning.drop_constant(df)
    assert dropped == ["a", "b"] and out.columns == ["c"]
    empty = spark.createDataFrame([], "a int")
    assert cleaning.drop_constant(empty)[1] == []
