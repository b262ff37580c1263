"""Ranking without funnelling a whole table through one task.

A window with ``orderBy`` but no ``partitionBy`` moves every row into a
single task.  ``ordered_position`` instead range-partitions the rows by the
sort key (a normal distributed sort), numbers rows inside each partition,
and adds the number of rows of the same group found in earlier partitions.
Only a table with one row per (partition, group) pair -- bounded by the
partition count plus the group count -- is ever brought together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import join_small
from tarmac.sources.storage import freeze

_PART_SHIFT = 33  # monotonically_increasing_id puts the partition id above bit 33


def ordered_position(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                     name: str = "position") -> DataFrame:
    """Add ``name``: the 0-based position of each row within its ``group_cols``
    group, in the total order ``order`` (which must break all ties)."""
    group_cols = list(group_cols)
    sort_key = [F.col(c).asc() for c in group_cols] + list(order)
    numbered = (df.orderBy(*sort_key)
                .withColumn("_mid", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright(F.col("_mid"), _PART_SHIFT))
                .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << _PART_SHIFT) - 1))))
    # Freeze so the counts below and the rows they are joined to come from one run.
    numbered = freeze(numbered)
    per_part = numbered.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1) if group_cols else Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    offsets = offsets.select("_part", *group_cols, "_offset", "_first")
    joined = join_small(numbered, offsets, ["_part", *group_cols], max_rows=1_000_000)
    return (joined.withColumn(name, (F.col("_offset") + F.col("_idx") - F.col("_first")).cast("int"))
            .drop("_mid", "_part", "_idx", "_offset", "_first"))


def tier_of_rank(rank: Column, splits: Sequence[float]) -> Column:
    """Bin id of ``rank`` for half-open bins ``[splits[i], splits[i+1])``.

    A null rank (a value never seen at fitting time) lands in the last bin.
    """
    n_bins = len(splits) - 1
    expr = F.lit(float(n_bins - 1))
    for i in range(n_bins - 2, -1, -1):
        expr = F.when(rank < F.lit(splits[i + 1]), F.lit(float(i))).otherwise(expr)
    return F.when(rank.isNull(), F.lit(float(n_bins - 1))).otherwise(expr)
