"""Column statistics that drive dropping and imputation.

Statistics are computed in one aggregate (optionally per group, e.g. per
delivery file).  Per-group statistics are small -- one row per group -- and
are joined back with a size-checked broadcast; global statistics are one row
and become literals, as Spark ML's ``Imputer`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import join_small


def column_stats(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (),
                 count_only: Sequence[str] = ()) -> DataFrame:
    """``by..., n_rows, <c>__n, <c>__sum`` for each column: rows, non-null values,
    exact sum; ``count_only`` columns (text) get just ``<c>__n``."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.sum(F.col(c).cast("long")).alias(f"{c}__sum")]
    aggs += [F.count(c).alias(f"{c}__n") for c in count_only]
    return df.groupBy(*by).agg(*aggs)


def rollup_stats(stats: DataFrame, columns: Sequence[str],
                 count_only: Sequence[str] = ()) -> DataFrame:
    """Combine per-group statistics into one global row (sums of sums and counts)."""
    aggs = [F.sum("n_rows").alias("n_rows")]
    for c in columns:
        aggs += [F.sum(f"{c}__n").alias(f"{c}__n"), F.sum(f"{c}__sum").alias(f"{c}__sum")]
    aggs += [F.sum(f"{c}__n").alias(f"{c}__n") for c in count_only]
    return stats.agg(*aggs)


def mean_expr(c: str):
    return F.try_divide(F.col(f"{c}__sum").cast("double"), F.col(f"{c}__n").cast("double"))


def truncated(mean_col):
    """Truncate toward zero, as filling a mean into an int column does."""
    return F.when(mean_col.isNotNull(), mean_col.cast("int"))


def fill_table(stats: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Long form: ``by..., column_name, mean, fill_value, nulls_before``."""
    rows = []
    for i, c in enumerate(columns):
        rows.append(F.struct(F.lit(c).alias("column_name"), mean_expr(c).alias("mean"),
                             truncated(mean_expr(c)).alias("fill_value"),
                             (F.col("n_rows") - F.col(f"{c}__n")).cast("long").alias("nulls_before")))
    return (stats.select(*by, F.explode(F.array(*rows)).alias("_s"))
            .select(*by, "_s.column_name", "_s.mean", "_s.fill_value", "_s.nulls_before"))


def sparse_columns(global_stats_row, columns: Sequence[str], numerator: int = 7,
                   denominator: int = 10) -> list[str]:
    """Columns whose null share is strictly above numerator/denominator (exact integer test)."""
    n = global_stats_row["n_rows"] or 0
    out = []
    for c in columns:
        nulls = n - (global_stats_row[f"{c}__n"] or 0)
        if nulls * denominator > numerator * n:
            out.append(c)
    return out


def fill_values_from_row(global_stats_row, columns: Sequence[str]) -> dict[str, int | None]:
    """Truncated means from one collected global statistics row."""
    out = {}
    for c in columns:
        n = global_stats_row[f"{c}__n"] or 0
        s = global_stats_row[f"{c}__sum"]
        out[c] = int(s / n) if n else None  # int() truncates toward zero
    return out


def fill_means(df: DataFrame, columns: Sequence[str], fills: dict[str, int | None] | DataFrame,
               by: Sequence[str] = ()) -> DataFrame:
    """Fill nulls with fitted values: a dict (global) or a per-group table of
    ``by..., <c>__fill`` columns joined on ``by``."""
    if isinstance(fills, dict):
        cols = []
        for name in df.columns:
            if name in columns and fills.get(name) is not None:
                cols.append(F.coalesce(F.col(name), F.lit(fills[name]).cast("int")).alias(name))
            else:
                cols.append(F.col(name))
        return df.select(*cols)
    joined = join_small(df, fills, list(by), how="left")
    cols = []
    for name in df.columns:
        if name in columns:
            cols.append(F.coalesce(F.col(name), F.col(f"{name}__fill")).alias(name))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)


def per_group_fills(stats: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """``by..., <c>__fill`` truncated means per group."""
    return stats.select(*by, *[truncated(mean_expr(c)).alias(f"{c}__fill") for c in columns])
