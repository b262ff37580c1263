"""Column profiles as DataFrames.

Wide statistics are computed in one aggregate over all columns (one scan,
map-side partial aggregation) and then unpivoted into long form.  Value
frequencies are computed once, from an unpivot of every column cast to
text, and distinct counts, distinct values, top values and column profiles
are all derived from that one frequency table.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.numbers import MISSING_TEXT, is_missing
from tarmac.operators.joins import join_small
from tarmac.sources.storage import freeze


def _long(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def _unpivot_row(wide: DataFrame, names: Sequence[str], value_cols: Sequence[str],
                 value_name: str = "value") -> DataFrame:
    """Turn a one-row-per-group wide aggregate into one row per (group, column)."""
    pairs = ", ".join(f"'{n}', `{c}`" for n, c in zip(names, value_cols))
    keep = [c for c in wide.columns if c not in set(value_cols)]
    return wide.selectExpr(*[f"`{k}`" for k in keep],
                           f"stack({len(value_cols)}, {pairs}) as (column_name, {value_name})")


def missing_flag(c: Column, sentinel: str | None) -> Column:
    return is_missing(c) if sentinel == MISSING_TEXT else (
        c.isNull() if sentinel is None else (c.isNull() | (c.cast("string") == F.lit(sentinel))))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None,
                sentinel: str | None = MISSING_TEXT, by: Sequence[str] = ()) -> DataFrame:
    """Per column (and per ``by`` group): rows whose value is null or the sentinel.

    Returns ``by..., n_rows, column_name, null_count``.  One scan whatever the width.
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(missing_flag(F.col(c), sentinel)).alias(f"_nc{i}") for i, c in enumerate(columns)]
    wide = df.groupBy(*by).agg(*aggs)
    return _unpivot_row(wide, columns, [f"_nc{i}" for i in range(len(columns))], "null_count")


def rows_with_missing(df: DataFrame, columns: Sequence[str] | None = None,
                      sentinel: str | None = MISSING_TEXT) -> DataFrame:
    """One row: total rows, rows with at least one missing value, and whether any exist."""
    columns = list(columns or df.columns)
    any_missing = F.lit(False)
    for c in columns:
        any_missing = any_missing | missing_flag(F.col(c), sentinel)
    return (df.agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_if(any_missing).alias("n_rows_with_missing"))
            .withColumn("has_missing", F.col("n_rows_with_missing") > 0))


def missing_ranking(null_table: DataFrame) -> DataFrame:
    """Rank columns by null count, descending, ties by name; ranks are unique.

    The input has one row per column, so the window below holds at most the
    table's width."""
    w = Window.orderBy(F.desc("null_count"), F.asc("column_name"))
    return null_table.select(F.row_number().over(w).cast("int").alias("rank"),
                             "column_name", "null_count")


def as_text(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    return [F.col(c).cast("string").alias(c) for c in columns]


def value_frequencies(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows per raw value of every column, null included: ``by..., column_name, value, count``.

    Values are compared as text (integers in decimal).  One scan: the columns
    are unpivoted inside the scan stage and partially aggregated before the
    shuffle, so a value held by a third of all rows costs one row per task.
    """
    columns = list(columns)
    text = df.select(*by, *as_text(df, columns))
    long = text.unpivot(list(by), columns, "column_name", "value")
    return long.groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def _all_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _long(df.sparkSession, [(c,) for c in columns], "column_name string")


def distinct_counts(freq: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values per column, null counted as one; 0 for a column with no rows."""
    counted = freq.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    allc = _all_columns(freq, columns)
    return (join_small(allc, counted, ["column_name"], how="left", bound=len(columns))
            .select("column_name", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct")))


def ranked_values(freq: DataFrame, k: int | None) -> DataFrame:
    """Rank values within each column by count descending, then value ascending
    with null first; keep ranks 1..k.  With a rank limit Spark keeps only the
    top k per column in each task before the shuffle."""
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc_nulls_first("value"))
    ranked = freq.withColumn("rank", F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked


def top_values(freq: DataFrame, k: int = 10) -> DataFrame:
    return ranked_values(freq, k).select("column_name", "rank", "value", "count")


def distinct_values(freq: DataFrame, columns: Sequence[str], max_values: int = 10) -> DataFrame:
    """Values of columns having at most ``max_values`` distinct values.

    The frequency table is read twice, so it is checkpointed once: the source
    is scanned a single time."""
    freq = freeze(freq)
    small = (freq.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") <= max_values).select("column_name"))
    return join_small(freq, small, ["column_name"], how="left_semi", bound=len(columns)).select(
        "column_name", "value")


def column_profile(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Profile columns by distinct count: 'constant' (<= 1), 'listed' (2..k) or 'top' (> k).

    Every value is listed for constant and listed columns; the top k for the rest.
    """
    columns = list(columns)
    # Read twice below (totals and ranks): checkpoint it so the source is scanned once.
    freq = freeze(value_frequencies(df, columns))
    totals = freq.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"),
                                             F.sum("count").alias("n_rows"))
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    dtypes = _long(df.sparkSession, [(c, types[c]) for c in columns], "column_name string, dtype string")
    meta = join_small(dtypes, totals, ["column_name"], how="inner", bound=len(columns))
    top = ranked_values(freq, k)
    kind = (F.when(F.col("n_distinct") <= 1, "constant")
            .when(F.col("n_distinct") <= k, "listed").otherwise("top"))
    return (join_small(top, meta, ["column_name"], how="inner", bound=len(columns))
            .select("column_name", "dtype", kind.alias("kind"), F.col("n_rows").cast("long"),
                    F.col("n_distinct").cast("long"), "rank", "value", "count"))


def exact_mean(c: Column) -> Column:
    """Mean of an integer column from an exact 64-bit sum and count."""
    return F.try_divide(F.sum(c.cast("long")).cast("double"), F.count(c).cast("double"))


def summary_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample standard deviation, min and max per numeric column, in one scan."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"_c{i}"), exact_mean(F.col(c)).alias(f"_m{i}"),
                 F.stddev_samp(F.col(c).cast("double")).alias(f"_s{i}"),
                 F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"'{c}', `_c{i}`, `_m{i}`, `_s{i}`, `_lo{i}`, `_hi{i}`" for i, c in enumerate(columns))
    return wide.selectExpr(
        f"stack({len(columns)}, {parts}) as (column_name, count, mean, stddev, min, max)")


def label_correlation(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Pearson correlation of each column with the label over complete pairs.

    Null when either side has zero variance (no division error)."""
    aggs = []
    for i, c in enumerate(columns):
        x, y = F.col(c).cast("double"), F.col(label).cast("double")
        sxy = F.regr_sxy(y, x)
        sxx = F.regr_sxx(y, x)
        syy = F.regr_syy(y, x)
        if c == label:
            corr = F.when(sxx > 0, F.lit(1.0))
        else:
            corr = F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
        aggs.append(corr.alias(f"_r{i}"))
    wide = df.agg(*aggs)
    return _unpivot_row(wide, columns, [f"_r{i}" for i in range(len(columns))], "correlation")


def group_means(df: DataFrame, by: Sequence[str], columns: Sequence[str],
                prefix: str = "Mean_") -> DataFrame:
    """Average every column for each group of ``by`` (null is a group of its own)."""
    return df.groupBy(*by).agg(*[exact_mean(F.col(c)).alias(prefix + c) for c in columns])


def approx_distinct_counts(df: DataFrame, columns: Sequence[str], rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of non-null distinct values per column, in one scan.

    The columns are unpivoted and sketched per column name, so each task keeps
    one small sketch per column instead of one very wide aggregation buffer."""
    columns = list(columns)
    long = df.select(*as_text(df, columns)).unpivot([], columns, "column_name", "value")
    est = long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    allc = _all_columns(df, columns)
    return (join_small(allc, est, ["column_name"], how="left", bound=len(columns))
            .select("column_name", F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("double")
                    .alias("approx_distinct")))


def approx_quantiles(values: Column, probabilities: Sequence[float], df: DataFrame,
                     accuracy: int = 10000) -> DataFrame:
    """Quantiles of ``values`` in one pass (Greenwald-Khanna summaries merged across tasks).

    Rank error is at most ``n / accuracy``."""
    probs = [float(p) for p in probabilities]
    arr = df.agg(F.percentile_approx(values, probs, accuracy).alias("q"))
    pairs = ", ".join(f"CAST({p!r} AS DOUBLE), q[{i}]" for i, p in enumerate(probs))
    return arr.selectExpr(f"stack({len(probs)}, {pairs}) as (probability, value)")


def table_overview(df: DataFrame) -> DataFrame:
    """Row count, column count and every column's position, name and type."""
    fields = df.schema.fields
    n_rows = df.agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]  # one number
    rows = [(i, f.name, f.dataType.simpleString(), n_rows, len(fields)) for i, f in enumerate(fields)]
    return _long(df.sparkSession, rows,
                 "position int, column_name string, type_name string, n_rows long, n_columns int")


def share_outliers(counts: DataFrame, part: str, whole: str, by: Sequence[str], factor: float = 2) -> DataFrame:
    """Rows of ``counts`` whose share ``part / whole`` is more than ``factor`` times the median share of their
    ``by`` group, or less than the median divided by ``factor``; adds ``share`` and ``median_share``.

    Each row counts once, whatever its ``whole`` (which must be positive), and an even group's median is the mean of
    its middle two.  Shares are compared as exact fractions, so one that stands exactly at a limit is no outlier."""
    times = Fraction(str(factor))
    group = Window.partitionBy(*by)
    ranked = (counts.withColumn("share", F.col(part) / F.col(whole))
              .withColumn("_k", F.row_number().over(group.orderBy("share"))).withColumn("_n", F.count(F.lit(1)).over(group)))
    middle = F.struct(F.col(part).alias("part"), F.col(whole).alias("whole"))
    low, high = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    medians = ranked.groupBy(*by).agg(F.max(F.when(F.col("_k") == low, middle)).alias("_lo"), F.max(F.when(F.col("_k") == high, middle)).alias("_hi"))
    # Both sides of each comparison, multiplied by all denominators; 12 digits each leave room for the product of three.
    exact = lambda c: F.col(c).cast("decimal(12,0)")
    own = exact(part) * exact("_lo.whole") * exact("_hi.whole")
    median = exact(whole) * (exact("_lo.part") * exact("_hi.whole") + exact("_hi.part") * exact("_lo.whole"))
    above = own.cast("decimal(38,0)") * F.lit(2 * times.denominator) > median.cast("decimal(38,0)") * F.lit(times.numerator)
    below = own.cast("decimal(38,0)") * F.lit(2 * times.numerator) < median.cast("decimal(38,0)") * F.lit(times.denominator)
    mean = (F.col("_lo.part") / F.col("_lo.whole") + F.col("_hi.part") / F.col("_hi.whole")) / 2
    return (ranked.drop("_k", "_n").join(medians, list(by)).where(above | below)
            .withColumn("median_share", mean).drop("_lo", "_hi"))
