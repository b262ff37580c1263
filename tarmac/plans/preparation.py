"""Jobs that clean and prepare the flight table.

Each job takes a Spark session and the folder holding the flight tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import cleaning
from tarmac.operators.cleaning import fill_constant
from tarmac.operators.features import bucketize
from tarmac.operators.imputation import column_stats, fill_means, fill_table, fill_values_from_row
from tarmac.operators.profiling import null_counts
from tarmac.plans.layout import (EXCLUDED_COLUMNS, FLIGHT_COLUMNS, IMPUTED_NUMERIC,
                                 KEPT_CATEGORICAL, KEPT_NUMERIC, LABEL, LEAKAGE_COLUMNS,
                                 ROW_KEY, SPARSE_DENOMINATOR, SPARSE_NUMERATOR, TIER_SPLITS)
from tarmac.plans.prepare import (MISSING_AIRPORT, fit_preparation, labelled_flights, prepare,
                                  typed_flights)
from tarmac.plans.sqltext import num, prepared_ctes, typed_select
from tarmac.sources.storage import freeze
from tarmac.sources.tables import read_table

RECORDS = "ontime_records"

# Reference SQL (DuckDB, flight tables as views) for the jobs below.
PREPARE_FLIGHTS_SQL = "WITH " + prepared_ctes() + "\nSELECT * FROM prepared"

DELAY_BY_ORIGIN_TIER_SQL = "WITH " + prepared_ctes() + """
SELECT Origin_cat AS origin_tier, count(*) AS flights, avg(ArrDelay) AS mean_arr_delay,
       avg(TaxiOut) AS mean_taxi_out
FROM prepared GROUP BY 1"""

CAST_BY_ROLE_SQL = typed_select()

LABELLED_ROWS_SQL = f"SELECT * FROM ({typed_select()}) WHERE ArrDelay IS NOT NULL"

COMPLETE_ROWS_SQL = (f"SELECT * FROM ({typed_select()}) WHERE "
                     + " AND ".join(f'"{c}" IS NOT NULL' for c in KEPT_NUMERIC + KEPT_CATEGORICAL))


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RECORDS)


def sentinel_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ``NA`` text becomes null in every text column."""
    return cleaning.sentinel_to_null(records(spark, folder), skip=("src_file",))


def drop_excluded(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table without the post-take-off and not-useful columns."""
    return cleaning.drop_columns(records(spark, folder), EXCLUDED_COLUMNS)


def drop_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table without the post-take-off columns and Year."""
    return cleaning.drop_columns(records(spark, folder), LEAKAGE_COLUMNS)


def cast_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Kept columns typed: numbers by the number rule, airports as text."""
    return typed_flights(records(spark, folder))


def labelled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows whose arrival delay is known."""
    return labelled_flights(records(spark, folder))


def complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows with no null in any kept column."""
    return cleaning.complete_rows(typed_flights(records(spark, folder)),
                                  KEPT_NUMERIC + KEPT_CATEGORICAL)


def select_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw column's position, type name and string / integer flags."""
    return cleaning.select_by_type(records(spark, folder))


def prepare_flights(spark: SparkSession, folder: str) -> DataFrame:
    """All-numeric, gap-free labelled rows with statistics fitted over the whole input."""
    return prepare(records(spark, folder))[0]


def delay_by_origin_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Mean arrival delay and imputed taxi-out time per origin-airport tier."""
    prepared = prepare_flights(spark, folder)
    return (prepared.groupBy(F.col("Origin_cat").alias("origin_tier"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.avg("ArrDelay").alias("mean_arr_delay"),
                 F.avg("TaxiOut").alias("mean_taxi_out")))


def airport_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """The airport dictionary: per column and value, its labelled-row count, rank and tier."""
    from tarmac.operators.features import frequency_dictionary
    from tarmac.operators.ranking import tier_of_rank
    labelled = labelled_flights(records(spark, folder))
    dictionary = frequency_dictionary(labelled, KEPT_CATEGORICAL, fill=MISSING_AIRPORT)
    return dictionary.select("column_name", "value", "n_rows", "rank",
                             tier_of_rank(F.col("rank"), TIER_SPLITS).alias("tier"))


def frequency_index(spark: SparkSession, folder: str) -> DataFrame:
    """Origin and destination replaced by their 0-based frequency rank."""
    from tarmac.operators.features import apply_dictionary, frequency_dictionary
    labelled = labelled_flights(records(spark, folder))
    dictionary = freeze(frequency_dictionary(labelled, KEPT_CATEGORICAL, fill=MISSING_AIRPORT))
    df = labelled.select(*ROW_KEY, *KEPT_CATEGORICAL)
    for c in KEPT_CATEGORICAL:
        df = apply_dictionary(df, dictionary, c, f"{c}_cat", fill=MISSING_AIRPORT)
    return df.select(*ROW_KEY, "Origin_cat", "Dest_cat")


def bucketize_taxi_out(spark: SparkSession, folder: str) -> DataFrame:
    """Taxi-out minutes of labelled rows binned below 10, 10-19 and 20 or more."""
    labelled = labelled_flights(records(spark, folder)).select(*ROW_KEY, "TaxiOut")
    return bucketize(labelled, "TaxiOut", TIER_SPLITS, "taxi_out_bin")


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric feature: mean over labelled rows, truncated fill value, nulls before and after."""
    labelled = labelled_flights(records(spark, folder))
    stats = freeze(column_stats(labelled, IMPUTED_NUMERIC))
    after = null_counts(imputed(labelled, stats), IMPUTED_NUMERIC).select("column_name", F.col("null_count").cast("long").alias("nulls_after"))
    return fill_table(stats, IMPUTED_NUMERIC).select("column_name", "mean", "fill_value", "nulls_before").join(after, "column_name")


def imputed(labelled: DataFrame, stats: DataFrame) -> DataFrame:
    """Labelled rows with numeric gaps filled by the truncated means in ``stats`` and missing airports by the text 0."""
    fills = fill_values_from_row(stats.first(), IMPUTED_NUMERIC)
    return fill_constant(fill_means(labelled, IMPUTED_NUMERIC, fills), MISSING_AIRPORT, KEPT_CATEGORICAL)


def impute_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows with missing airports as the text 0; numbers keep their gaps."""
    return fill_constant(labelled_flights(records(spark, folder)), MISSING_AIRPORT, KEPT_CATEGORICAL)


IMPUTE_CONSTANT_SQL = (f"SELECT * REPLACE (coalesce(Origin, '0') AS Origin, coalesce(Dest, '0') AS Dest) "
                       f"FROM ({typed_select()}) WHERE ArrDelay IS NOT NULL")


def impute_mean_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """impute_mean computed separately for every delivery file."""
    labelled = labelled_flights(records(spark, folder))
    stats = column_stats(labelled, IMPUTED_NUMERIC, by=["src_file"])
    return fill_table(stats, IMPUTED_NUMERIC, by=["src_file"]).select(
        "src_file", "column_name", "mean", "fill_value", "nulls_before")


def _raw_labelled(raw: DataFrame) -> DataFrame:
    """Raw rows whose arrival delay is readable by the number rule."""
    from tarmac.functions.numbers import number_rule
    types = {f.name: f.dataType for f in raw.schema.fields}
    return raw.where(number_rule(F.col(LABEL), types[LABEL]).isNotNull())


def drop_sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw flight column: missing values among labelled rows and whether the
    share is above 70% (compared exactly), which drops the column."""
    counts = null_counts(_raw_labelled(records(spark, folder)), FLIGHT_COLUMNS)
    return counts.select(
        "column_name", "null_count", F.col("n_rows").cast("long"),
        (F.col("null_count") * SPARSE_DENOMINATOR > F.col("n_rows") * SPARSE_NUMERATOR).alias("dropped"))


DROP_SPARSE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE "{c}" IS NULL OR CAST("{c}" AS VARCHAR) = 'NA') AS null_count,
        count(*) AS n_rows,
        count(*) FILTER (WHERE "{c}" IS NULL OR CAST("{c}" AS VARCHAR) = 'NA') * 10 > count(*) * 7 AS dropped
        FROM ontime_records WHERE {num('ArrDelay')} IS NOT NULL""" for c in FLIGHT_COLUMNS)


def drop_constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw flight column: distinct raw values among labelled rows; dropped when exactly one."""
    from tarmac.functions.numbers import number_rule
    from tarmac.operators.profiling import distinct_counts, value_frequencies
    lab = _raw_labelled(records(spark, folder))
    counts = distinct_counts(value_frequencies(lab, FLIGHT_COLUMNS), FLIGHT_COLUMNS)
    return counts.select("column_name", "n_distinct", (F.col("n_distinct") == 1).alias("dropped"))


DROP_CONSTANT_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(DISTINCT CAST("{c}" AS VARCHAR)) + max(CASE WHEN "{c}" IS NULL THEN 1 ELSE 0 END) AS n_distinct,
        count(DISTINCT CAST("{c}" AS VARCHAR)) + max(CASE WHEN "{c}" IS NULL THEN 1 ELSE 0 END) = 1 AS dropped
        FROM ontime_records WHERE {num('ArrDelay')} IS NOT NULL""" for c in FLIGHT_COLUMNS)


# ---------------------------------------------------------------- SQL of the fitted tables

_LAB_CTE = f"lab AS (SELECT * FROM ({typed_select()}) WHERE ArrDelay IS NOT NULL)"

_DICT_CTE = _LAB_CTE + """,
cnt AS (SELECT 'Origin' AS column_name, coalesce(Origin, '0') AS value, count(*) AS n_rows FROM lab GROUP BY 1, 2
        UNION ALL SELECT 'Dest', coalesce(Dest, '0'), count(*) FROM lab GROUP BY 1, 2),
dict AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value ASC) - 1 AS INTEGER) AS rank FROM cnt)"""

AIRPORT_TIERS_SQL = f"""WITH {_DICT_CTE}
SELECT column_name, value, n_rows, rank, CASE WHEN rank < 10 THEN CAST(0 AS DOUBLE) WHEN rank < 20 THEN CAST(1 AS DOUBLE) ELSE CAST(2 AS DOUBLE) END AS tier FROM dict"""

FREQUENCY_INDEX_SQL = f"""WITH {_DICT_CTE}
SELECT l.src_file, l.line_no, CAST(o.rank AS DOUBLE) AS Origin_cat, CAST(d.rank AS DOUBLE) AS Dest_cat
FROM lab l JOIN dict o ON o.column_name = 'Origin' AND o.value = coalesce(l.Origin, '0')
JOIN dict d ON d.column_name = 'Dest' AND d.value = coalesce(l.Dest, '0')"""

BUCKETIZE_TAXI_OUT_SQL = f"""WITH {_LAB_CTE}
SELECT src_file, line_no, TaxiOut, CAST(CASE WHEN TaxiOut IS NULL THEN NULL WHEN TaxiOut < 10 THEN 0
       WHEN TaxiOut < 20 THEN 1 ELSE 2 END AS DOUBLE) AS taxi_out_bin FROM lab"""

IMPUTE_MEAN_SQL = f"WITH {_LAB_CTE} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, avg("{c}") AS mean, CAST(trunc(avg("{c}")) AS INTEGER) AS fill_value,
        count(*) - count("{c}") AS nulls_before, CASE WHEN avg("{c}") IS NULL THEN count(*) - count("{c}") ELSE 0 END AS nulls_after
        FROM lab""" for c in IMPUTED_NUMERIC)

IMPUTE_MEAN_PER_FILE_SQL = f"WITH {_LAB_CTE} " + " UNION ALL ".join(
    f"""SELECT src_file, '{c}' AS column_name, avg("{c}") AS mean, CAST(trunc(avg("{c}")) AS INTEGER) AS fill_value,
        count(*) - count("{c}") AS nulls_before FROM lab GROUP BY src_file""" for c in IMPUTED_NUMERIC)


def delay_by_taxi_out_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled flights per taxi-out bin (below 10, 10-19, 20 or more minutes, or
    unknown) with their mean arrival delay: how ground time before take-off
    relates to the label."""
    labelled = labelled_flights(records(spark, folder)).select("TaxiOut", LABEL)
    binned = bucketize(labelled, "TaxiOut", TIER_SPLITS, "taxi_out_bin")
    return binned.groupBy("taxi_out_bin").agg(F.count(F.lit(1)).alias("flights"),
                                             F.avg(LABEL).alias("mean_arr_delay"))


DELAY_BY_TAXI_OUT_BIN_SQL = f"""WITH {_LAB_CTE}
SELECT CASE WHEN TaxiOut IS NULL THEN NULL WHEN TaxiOut < 10 THEN CAST(0 AS DOUBLE) WHEN TaxiOut < 20 THEN CAST(1 AS DOUBLE) ELSE CAST(2 AS DOUBLE) END AS taxi_out_bin,
       count(*) AS flights, avg(ArrDelay) AS mean_arr_delay FROM lab GROUP BY 1"""


CAUSE_SHARES = ["carrier_share", "weather_share", "nas_share", "security_share", "late_aircraft_share"]


def delay_cause_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin-airport tier and flight month, over labelled flights whose five
    delay-cause minutes are all readable: flights and each cause's share of the
    summed cause minutes (null when they sum to zero).  Tiers are the
    preparation's busy / middling / quiet origin tiers."""
    from tarmac.functions.numbers import number_rule
    from tarmac.operators.features import apply_dictionary, frequency_dictionary
    from tarmac.plans.layout import CAUSE_COLUMNS

    raw = records(spark, folder)
    labelled = labelled_flights(raw, keep=ROW_KEY + CAUSE_COLUMNS)
    dictionary = freeze(frequency_dictionary(labelled, ["Origin"], fill=MISSING_AIRPORT))
    causes = labelled.select("Year", "Month", "Origin",
                             *[number_rule(F.col(c)).alias(c) for c in CAUSE_COLUMNS])
    tiered = apply_dictionary(causes.dropna(subset=CAUSE_COLUMNS), dictionary, "Origin", "origin_tier",
                              splits=TIER_SPLITS, fill=MISSING_AIRPORT)
    total = sum((F.sum(F.col(c).cast("long")) for c in CAUSE_COLUMNS[1:]), F.sum(F.col(CAUSE_COLUMNS[0]).cast("long")))
    grouped = tiered.groupBy("origin_tier", "Year", "Month").agg(
        F.count(F.lit(1)).alias("n_flights"), total.alias("_total"),
        *[F.sum(F.col(c).cast("long")).alias(f"_{c}") for c in CAUSE_COLUMNS])
    return grouped.select(
        F.col("origin_tier").cast("double").alias("origin_tier"), "Year", "Month", "n_flights",
        *[F.when(F.col("_total") != 0, F.col(f"_{c}") / F.col("_total")).alias(name)
          for c, name in zip(CAUSE_COLUMNS, CAUSE_SHARES)])


DELAY_CAUSE_SHARES_SQL = f"""
WITH lab AS (SELECT *, {num('ArrDelay')} AS y FROM ontime_records),
l2 AS (SELECT * FROM lab WHERE y IS NOT NULL),
oc AS (SELECT coalesce(CASE WHEN Origin = 'NA' THEN NULL ELSE Origin END, '0') AS v, count(*) AS n FROM l2 GROUP BY 1),
orank AS (SELECT v, row_number() OVER (ORDER BY n DESC, v ASC) - 1 AS r FROM oc),
c AS (SELECT Year, Month, coalesce(CASE WHEN Origin = 'NA' THEN NULL ELSE Origin END, '0') AS v,
             {num('CarrierDelay')} AS c1, {num('WeatherDelay')} AS c2, {num('NASDelay')} AS c3,
             {num('SecurityDelay')} AS c4, {num('LateAircraftDelay')} AS c5 FROM l2),
t AS (SELECT CAST(CASE WHEN o.r < 10 THEN 0 WHEN o.r < 20 THEN 1 ELSE 2 END AS DOUBLE) AS origin_tier, Year, Month,
             count(*) AS n_flights, sum(c1 + c2 + c3 + c4 + c5) AS tot,
             sum(c1) AS s1, sum(c2) AS s2, sum(c3) AS s3, sum(c4) AS s4, sum(c5) AS s5
      FROM c JOIN orank o USING (v)
      WHERE c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL AND c5 IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT origin_tier, Year, Month, n_flights,
       CASE WHEN tot <> 0 THEN CAST(s1 AS DOUBLE) / CAST(tot AS DOUBLE) END AS carrier_share,
       CASE WHEN tot <> 0 THEN CAST(s2 AS DOUBLE) / CAST(tot AS DOUBLE) END AS weather_share,
       CASE WHEN tot <> 0 THEN CAST(s3 AS DOUBLE) / CAST(tot AS DOUBLE) END AS nas_share,
       CASE WHEN tot <> 0 THEN CAST(s4 AS DOUBLE) / CAST(tot AS DOUBLE) END AS security_share,
       CASE WHEN tot <> 0 THEN CAST(s5 AS DOUBLE) / CAST(tot AS DOUBLE) END AS late_aircraft_share
FROM t"""
