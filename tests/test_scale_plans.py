"""Plan shapes that matter at scale, checked on a skewed table built here: one
airport and one delivery file hold a third of all rows."""

from pyspark.sql import functions as F

from tarmac.operators.deliveries import latest_per_key
from tarmac.plans.layout import KEPT_CATEGORICAL, KEPT_NUMERIC
from tarmac.plans.prepare import fit_preparation


def _skewed(spark, n=3000):
    # Made-up flight rows for the test: every third row departs from the hub "HUB"
    # and comes from the same delivery file.
    df = spark.range(0, n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hub.csv.bz2")).otherwise(
            F.concat(F.lit("f"), (F.col("id") % 7).cast("string"), F.lit(".csv.bz2"))).alias("src_file"),
        F.col("id").alias("line_no"),
        *[((F.col("id") * (i + 3)) % 97).cast("int").alias(c) for i, c in enumerate(KEPT_NUMERIC)],
        F.when(F.col("id") % 3 == 0, F.lit("HUB")).otherwise(
            F.concat(F.lit("A"), (F.col("id") % 40).cast("string"))).alias("Origin"),
        F.concat(F.lit("D"), (F.col("id") % 25).cast("string")).alias("Dest"))
    return df


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_preparation_joins_fitted_tables_by_broadcast(spark):
    df = _skewed(spark)
    for by in ((), ("src_file",)):
        fitted = fit_preparation(df, by=by)
        plan = _plan(fitted.transform(df))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        rows = fitted.transform(df).collect()
        assert len(rows) == 3000
        assert all(r.Origin_cat is not None and r.Dest_cat is not None for r in rows)


def test_hub_is_busiest_tier(spark):
    df = _skewed(spark)
    fitted = fit_preparation(df)
    d = {(r.column_name, r.value): r.rank for r in fitted.dictionary.collect()}
    assert d[("Origin", "HUB")] == 0


def test_latest_per_key_aggregates_partially(spark):
    df = _skewed(spark).withColumn("loaded_at", F.col("line_no"))
    reduced = latest_per_key(df, ["Origin"], ["loaded_at", "src_file", "line_no"])
    plan = _plan(reduced)
    assert "partial_max" in plan
    got = {r.Origin: r.line_no for r in reduced.collect()}
    assert got["HUB"] == 2997


def test_prepared_table_reads_only_kept_columns(spark, small):
    from tarmac.plans.preparation import prepare_flights
    plan = _plan(prepare_flights(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ArrDelay" in scan and "Origin" in scan
    import re
    for dropped in ("TailNum", "CancellationCode", "CarrierDelay", "ArrTime"):
        assert not re.search(rf"(?<![A-Za-z]){dropped}#", scan), dropped
