"""Jobs that profile the raw flight table.

All wide statistics are single-scan aggregates; the value-level profiles
share one frequency table built from an unpivot of every column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.numbers import number_rule
from tarmac.operators import cleaning, profiling
from tarmac.plans.layout import (FLIGHT_COLUMNS, KEPT_NUMERIC, LABEL, LEAKAGE_COLUMNS, ROW_KEY)
from tarmac.plans.prepare import labelled_flights, prepare
from tarmac.plans.sqltext import num, prepared_ctes, typed_select
from tarmac.sources.storage import scratch_path
from tarmac.sources.tables import read_table

RECORDS = "ontime_records"
ALL_COLUMNS = ["src_file", "line_no", "loaded_at"] + FLIGHT_COLUMNS


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RECORDS)


def _missing_sql(c: str) -> str:
    return f"(\"{c}\" IS NULL OR CAST(\"{c}\" AS VARCHAR) = 'NA')"


def _text_union(columns, source="ontime_records", extra="") -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(\"{c}\" AS VARCHAR) AS value{extra} FROM {source}"
        for c in columns)


# ---------------------------------------------------------------- overview

def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count, and each column's position, name and type."""
    return profiling.table_overview(records(spark, folder))


def null_row_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether any row has a missing value (null or ``NA``), and how many do."""
    return profiling.rows_with_missing(records(spark, folder))


NULL_ROW_CHECK_SQL = f"""
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE {' OR '.join(_missing_sql(c) for c in ALL_COLUMNS)}) AS n_rows_with_missing,
       count(*) FILTER (WHERE {' OR '.join(_missing_sql(c) for c in ALL_COLUMNS)}) > 0 AS has_missing
FROM ontime_records"""


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (null or ``NA``) per column."""
    return profiling.null_counts(records(spark, folder)).select("column_name", "null_count")


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c)}) AS null_count FROM ontime_records"
    for c in ALL_COLUMNS)


def missing_value_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Columns ranked from most to least missing values."""
    return profiling.missing_ranking(null_counts(spark, folder))


MISSING_VALUE_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY null_count DESC, column_name ASC) AS INTEGER) AS rank,
       column_name, null_count FROM ({NULL_COUNTS_SQL})"""


def per_file_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per delivery file and flight column."""
    return profiling.null_counts(records(spark, folder), FLIGHT_COLUMNS, by=["src_file"]).select(
        "src_file", "column_name", F.col("n_rows").cast("long"), "null_count")


PER_FILE_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT src_file, '{c}' AS column_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {_missing_sql(c)}) AS null_count FROM ontime_records GROUP BY src_file"
    for c in FLIGHT_COLUMNS)


def file_completeness_outliers(spark: SparkSession, folder: str, factor: float = 2) -> DataFrame:
    """Files and columns whose share of missing values is over ``factor`` times that of the median file, or below it divided by ``factor``."""
    counts = per_file_null_profile(spark, folder)
    return profiling.share_outliers(counts, "null_count", "n_rows", ["column_name"], factor).select(
        "src_file", "column_name", F.col("share").alias("missing_share"), "median_share")


# Shares are compared as whole numbers: x/y > 2 * (a/b + c/d) / 2 where x*b*d > y * (a*d + c*b).
FILE_COMPLETENESS_OUTLIERS_SQL = f"""
WITH p AS (SELECT *, null_count / n_rows AS share FROM ({PER_FILE_NULL_PROFILE_SQL})),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY share) AS k, count(*) OVER (PARTITION BY column_name) AS n FROM p),
m AS (SELECT column_name, median(share) AS median_share,
             max(null_count) FILTER (k = (n + 1) // 2) AS a, max(n_rows) FILTER (k = (n + 1) // 2) AS b,
             max(null_count) FILTER (k = n // 2 + 1) AS c, max(n_rows) FILTER (k = n // 2 + 1) AS d FROM r GROUP BY 1)
SELECT src_file, column_name, share AS missing_share, median_share FROM p JOIN m USING (column_name)
WHERE null_count * b * d > n_rows * (a * d + c * b) OR 4 * null_count * b * d < n_rows * (a * d + c * b)"""


# ---------------------------------------------------------------- values

def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw value of every flight column, null included."""
    return profiling.value_frequencies(records(spark, folder), FLIGHT_COLUMNS)


VALUE_FREQUENCIES_SQL = f"""
SELECT column_name, value, count(*) AS count FROM ({_text_union(FLIGHT_COLUMNS)}) GROUP BY 1, 2"""


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct raw values per flight column, null counted as one."""
    return profiling.distinct_counts(value_frequencies(spark, folder), FLIGHT_COLUMNS)


DISTINCT_COUNTS_SQL = f"SELECT column_name, count(*) AS n_distinct FROM ({VALUE_FREQUENCIES_SQL}) GROUP BY 1"


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values of the flight columns having at most ten distinct values."""
    return profiling.distinct_values(value_frequencies(spark, folder), FLIGHT_COLUMNS, 10)


DISTINCT_VALUES_SQL = f"""
WITH f AS ({VALUE_FREQUENCIES_SQL}),
d AS (SELECT column_name FROM f GROUP BY 1 HAVING count(*) <= 10)
SELECT column_name, value FROM f WHERE column_name IN (SELECT column_name FROM d)"""


def top_values(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most frequent raw values per flight column, ties by value with null first."""
    return profiling.top_values(value_frequencies(spark, folder), 10)


TOP_VALUES_SQL = f"""
SELECT * FROM (
  SELECT column_name,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS FIRST) AS INTEGER) AS rank,
         value, count FROM ({VALUE_FREQUENCIES_SQL})) WHERE rank <= 10"""


def _profile_sql(columns) -> str:
    types = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, '{'int' if c not in _STRING else 'string'}' AS dtype" for c in columns)
    return f"""
WITH f AS (SELECT column_name, value, count(*) AS count FROM ({_text_union(columns)}) GROUP BY 1, 2),
t AS (SELECT column_name, count(*) AS n_distinct, sum(count) AS n_rows FROM f GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS FIRST) AS INTEGER) AS rank FROM f),
ty AS ({types})
SELECT r.column_name, ty.dtype,
       CASE WHEN t.n_distinct <= 1 THEN 'constant' WHEN t.n_distinct <= 10 THEN 'listed' ELSE 'top' END AS kind,
       CAST(t.n_rows AS BIGINT) AS n_rows, t.n_distinct, r.rank, r.value, r.count
FROM r JOIN t USING (column_name) JOIN ty USING (column_name) WHERE r.rank <= 10"""


_STRING = {"DepTime", "ArrTime", "UniqueCarrier", "TailNum", "ActualElapsedTime", "CRSElapsedTime",
           "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "TaxiIn", "TaxiOut",
           "CancellationCode", "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
           "LateAircraftDelay"}


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight column profiled as constant, a short list of values, or its top ten."""
    return profiling.column_profile(records(spark, folder), FLIGHT_COLUMNS, 10)


COLUMN_PROFILE_SQL = _profile_sql(FLIGHT_COLUMNS)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-null values per flight column, in one pass."""
    return profiling.approx_distinct_counts(records(spark, folder), FLIGHT_COLUMNS)


QUANTILE_PROBABILITIES = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated quantiles of readable arrival delays, rank error at most n/10000."""
    raw = records(spark, folder)
    types = {f.name: f.dataType for f in raw.schema.fields}
    return profiling.approx_quantiles(number_rule(F.col(LABEL), types[LABEL]),
                                      QUANTILE_PROBABILITIES, raw, accuracy=10000)


# ---------------------------------------------------------------- typed statistics

def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, sample standard deviation, min and max of each typed numeric column of labelled rows."""
    return profiling.summary_stats(labelled_flights(records(spark, folder)), KEPT_NUMERIC)


SUMMARY_STATS_SQL = f"WITH lab AS (SELECT * FROM ({typed_select()}) WHERE ArrDelay IS NOT NULL) " + \
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(\"{c}\") AS count, avg(\"{c}\") AS mean, "
        f"stddev_samp(\"{c}\") AS stddev, min(\"{c}\") AS min, max(\"{c}\") AS max FROM lab"
        for c in KEPT_NUMERIC)


def label_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of each integer column of the prepared table with arrival delay."""
    prepared = prepare(records(spark, folder))[0]
    return profiling.label_correlation(prepared, [c for c in KEPT_NUMERIC if c in prepared.columns], LABEL)


LABEL_CORRELATION_SQL = "WITH " + prepared_ctes() + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN var_pop(\"{c}\") > 0 AND var_pop(ArrDelay) > 0 "
    f"THEN corr(\"{c}\", ArrDelay) END AS correlation FROM prepared" for c in KEPT_NUMERIC)


def group_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of every numeric column per (Origin, Dest) pair of labelled rows."""
    return profiling.group_means(labelled_flights(records(spark, folder)), ["Origin", "Dest"], KEPT_NUMERIC)


GROUP_MEANS_SQL = (f"SELECT Origin, Dest, "
                   + ", ".join(f"avg(\"{c}\") AS \"Mean_{c}\"" for c in KEPT_NUMERIC)
                   + f" FROM ({typed_select()}) WHERE ArrDelay IS NOT NULL GROUP BY Origin, Dest")


def monthly_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, labelled rows, cancellations and mean arrival delay per flight month."""
    raw = records(spark, folder)
    types = {f.name: f.dataType for f in raw.schema.fields}
    delay = number_rule(F.col(LABEL), types[LABEL])
    return raw.groupBy("Year", "Month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(delay).alias("n_labelled"),
        profiling.exact_mean(delay).alias("mean_arr_delay"),
        F.count_if(F.col("Cancelled") == 1).alias("n_cancelled"))


MONTHLY_DELAY_SUMMARY_SQL = f"""
SELECT Year, Month, count(*) AS n_rows, count({num('ArrDelay')}) AS n_labelled,
       avg({num('ArrDelay')}) AS mean_arr_delay, count(*) FILTER (WHERE Cancelled = 1) AS n_cancelled
FROM ontime_records GROUP BY 1, 2"""

FILE_MONTH_PATTERN = r"_([0-9]{4})_([0-9]{2})_"


def late_rows_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery file: rows whose flight month is before (late) or after the file's month."""
    raw = records(spark, folder)
    fy = F.regexp_extract("src_file", FILE_MONTH_PATTERN, 1)
    fm = F.regexp_extract("src_file", FILE_MONTH_PATTERN, 2)
    per_file = raw.groupBy("src_file", "Year", "Month").agg(F.count(F.lit(1)).alias("n"))
    with_month = per_file.select(
        "src_file", "Year", "Month", "n",
        F.when(fy != "", fy.cast("int")).alias("file_year"),
        F.when(fm != "", fm.cast("int")).alias("file_month"))
    flight = F.col("Year") * 12 + F.col("Month")
    filem = F.col("file_year") * 12 + F.col("file_month")
    return with_month.groupBy("src_file", "file_year", "file_month").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.when(F.col("file_year").isNotNull(), F.sum(F.when(flight < filem, F.col("n")).otherwise(0)))
        .cast("long").alias("n_late"),
        F.when(F.col("file_year").isNotNull(), F.sum(F.when(flight > filem, F.col("n")).otherwise(0)))
        .cast("long").alias("n_future"))


LATE_ROWS_BY_FILE_SQL = r"""
WITH f AS (SELECT *, CAST(NULLIF(regexp_extract(src_file, '_([0-9]{4})_([0-9]{2})_', 1), '') AS INTEGER) AS fy,
                      CAST(NULLIF(regexp_extract(src_file, '_([0-9]{4})_([0-9]{2})_', 2), '') AS INTEGER) AS fm
           FROM ontime_records)
SELECT src_file, fy AS file_year, fm AS file_month, count(*) AS n_rows,
       CASE WHEN fy IS NOT NULL THEN count(*) FILTER (WHERE Year * 12 + Month < fy * 12 + fm) END AS n_late,
       CASE WHEN fy IS NOT NULL THEN count(*) FILTER (WHERE Year * 12 + Month > fy * 12 + fm) END AS n_future
FROM f GROUP BY 1, 2, 3"""


# ---------------------------------------------------------------- preview and exploration

def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first n raw rows by (src_file, line_no); a top-k, not a sort of the whole table."""
    return records(spark, folder).orderBy(*ROW_KEY).limit(n)


PREVIEW_ROWS_SQL = "SELECT * FROM ontime_records ORDER BY src_file, line_no LIMIT 20"


@dataclass
class Exploration:
    preview: DataFrame
    trimmed: DataFrame
    profile: DataFrame


def explore(raw: DataFrame, n_preview: int = 20) -> Exploration:
    """Preview the raw table, drop the leaking columns and Year, profile the rest."""
    preview = raw.orderBy(*ROW_KEY).limit(n_preview)
    trimmed = cleaning.drop_columns(raw, LEAKAGE_COLUMNS)
    profiled = [c for c in FLIGHT_COLUMNS if c not in LEAKAGE_COLUMNS]
    return Exploration(preview, trimmed, profiling.column_profile(trimmed, profiled, 10))


def explore_flights(spark: SparkSession, folder: str, preview: str | None = None) -> DataFrame:
    """Profile of the flight columns left after dropping the leaking columns and Year; the
    first rows of the raw table are written as Parquet to ``preview``."""
    found = explore(records(spark, folder))
    found.preview.write.mode("overwrite").parquet(preview or scratch_path(spark, "preview"))
    return found.profile


EXPLORE_FLIGHTS_SQL = _profile_sql([c for c in FLIGHT_COLUMNS if c not in LEAKAGE_COLUMNS])


def carrier_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier and flight month, over rows with a readable arrival delay: flights,
    mean delay, an approximate median (rank error at most 1/1000 of the group)
    and the share of flights arriving 15 or more minutes late.

    Sketches merge across tasks, so a carrier holding a large share of all
    flights is summarised without gathering its rows in one place."""
    raw = records(spark, folder)
    types = {f.name: f.dataType for f in raw.schema.fields}
    delay = number_rule(F.col(LABEL), types[LABEL])
    rows = raw.select("UniqueCarrier", "Year", "Month", delay.alias("delay")).where(F.col("delay").isNotNull())
    return rows.groupBy("UniqueCarrier", "Year", "Month").agg(
        F.count(F.lit(1)).alias("flights"),
        profiling.exact_mean(F.col("delay")).alias("mean_arr_delay"),
        F.percentile_approx("delay", 0.5, 1000).alias("median_arr_delay"),
        (F.count_if(F.col("delay") >= 15) / F.count(F.lit(1))).alias("delayed_share"))
