"""How far two tables' columns differ in distribution, exactly and from counts of values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.profiling import value_frequencies

# Values are summed by all but their last 16 bits first, so a window orders 65,536 rows at most.
_NEAR_BITS = 16


def column_drift(known: DataFrame, new: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Compare the columns of ``known`` and ``new`` by their values other than null.

    ``distance`` of a ``numeric`` (32-bit integer) column is the largest difference, over all x, between the two
    tables' shares of values up to x; of a ``categorical`` one, half the sum of the differences between its values'
    shares.  It is 0 for equal distributions, 1 at most, and null if a table has no value.
    Returns ``column_name``, ``n_known``, ``n_new``, ``missing_known``, ``missing_new``, ``distance``."""
    columns = [*numeric, *categorical]
    sides = [value_frequencies(df, columns).select("column_name", "value", *[(F.col("count") if side == i else F.lit(0)).alias(n)
                                                                          for i, n in enumerate(["known", "new"])])
             for side, df in enumerate([known, new])]
    counts = sides[0].union(sides[1]).groupBy("column_name", "value").agg(F.sum("known").alias("known"), F.sum("new").alias("new"))
    filled = F.col("value").isNotNull()
    totals = counts.groupBy("column_name").agg(*[
        F.coalesce(F.sum(F.when(filled if kind == "n" else ~filled, F.col(side))), F.lit(0)).alias(f"{kind}_{side}")
        for kind in ("n", "missing") for side in ("known", "new")])
    # One row per column of the tables.
    every = F.broadcast(known.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
                        .join(totals, "column_name", "left").fillna(0))

    shares = counts.where(filled).join(every, "column_name")
    apart = lambda known, new: F.abs(F.try_divide(known, F.col("n_known")) - F.try_divide(new, F.col("n_new")))
    unlike = (shares.where(F.col("column_name").isin(list(categorical))).groupBy("column_name")
              .agg((F.sum(apart(F.col("known"), F.col("new"))) / 2).alias("distance")))

    numbers = shares.where(F.col("column_name").isin(list(numeric))).withColumn("value", F.col("value").cast("long"))
    numbers = numbers.withColumn("far", F.shiftright("value", _NEAR_BITS))
    far = numbers.groupBy("column_name", "far").agg(F.sum("known").alias("known"), F.sum("new").alias("new"))
    before = Window.partitionBy("column_name").orderBy("far").rowsBetween(Window.unboundedPreceding, -1)
    far = far.select("column_name", "far", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("known", "new")])
    up_to = Window.partitionBy("column_name", "far").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = numbers.withColumn("known", F.sum("known").over(up_to)).withColumn("new", F.sum("new").over(up_to)).join(far, ["column_name", "far"])
    gaps = running.groupBy("column_name").agg(
        F.max(apart(F.col("known") + F.col("known_before"), F.col("new") + F.col("new_before"))).alias("distance"))
    return every.join(gaps.union(unlike), "column_name", "left").select(
        "column_name", "n_known", "n_new", "missing_known", "missing_new", "distance")
