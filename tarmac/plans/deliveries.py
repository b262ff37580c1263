"""Jobs over repeated, revised and suspicious deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.packing import pack
from tarmac.operators.current_table import merge_into_table
from tarmac.operators.deliveries import collapse_copies, version_changes
from tarmac.operators.validation import check_rows, date_checks, flag_checks, integer_text_checks
from tarmac.plans.layout import FLIGHT_COLUMNS, FLIGHT_IDENTITY, INTEGER_TEXT_COLUMNS, ROW_KEY
from tarmac.sources.storage import scratch_path
from tarmac.sources.tables import read_table

RECORDS = "ontime_records"
PRECEDENCE = ["loaded_at", "src_file", "line_no"]


def deduplicate_file_lines(raw: DataFrame) -> DataFrame:
    """Flight rows with copies inside one file collapsed onto the first line, plus ``n_copies``."""
    return collapse_copies(raw, ["src_file"], FLIGHT_COLUMNS, "line_no")


def dedupe_repeated_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the deduplicated flight rows and return, per kept line, how many copies it had."""
    out = out or scratch_path(spark, "deduplicated")
    deduplicate_file_lines(read_table(spark, folder, RECORDS)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("src_file", "line_no", "n_copies")


_EQ = " AND ".join(f"a.\"{c}\" IS NOT DISTINCT FROM b.\"{c}\"" for c in FLIGHT_COLUMNS)

DEDUPE_REPEATED_LINES_SQL = ("SELECT src_file, min(line_no) AS line_no, count(*) AS n_copies "
                             "FROM ontime_records GROUP BY src_file, "
                             + ", ".join(f'"{c}"' for c in FLIGHT_COLUMNS))


def apply_revised_deliveries(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """All deliveries merged into the current flight table, later files winning; returns that table.

    ``table`` is where it is kept, with a folder ``<table>-staging`` beside it; a new one by default.
    Running again with the same files changes nothing."""
    table = (table or scratch_path(spark, "current-flights")).rstrip("/")
    return merge_into_table(read_table(spark, folder, RECORDS), table, f"{table}-staging",
                            FLIGHT_IDENTITY, PRECEDENCE, ["Year", "Month"])


APPLY_REVISED_DELIVERIES_SQL = ("SELECT * EXCLUDE (_r) FROM (SELECT *, row_number() OVER (PARTITION BY "
                                + ", ".join(f'"{c}"' for c in FLIGHT_IDENTITY)
                                + " ORDER BY loaded_at DESC, src_file DESC, line_no DESC) AS _r "
                                "FROM ontime_records) WHERE _r = 1")


def flight_checks():
    return (integer_text_checks(INTEGER_TEXT_COLUMNS)
            + date_checks("Year", "Month", "DayofMonth", "DayOfWeek")
            + flag_checks(["Cancelled", "Diverted"]))


def validate_flight_rows(spark: SparkSession, folder: str, quarantine: str | None = None,
                         clean: str | None = None) -> DataFrame:
    """Every format violation of the raw rows, written to a quarantine table and returned; rows
    without any are written unchanged to ``clean``."""
    checked = check_rows(read_table(spark, folder, RECORDS), flight_checks(), ROW_KEY)
    quarantine = quarantine or scratch_path(spark, "quarantine")
    checked.violations.write.mode("overwrite").parquet(quarantine)
    checked.clean.write.mode("overwrite").parquet(clean or scratch_path(spark, "valid"))
    return spark.read.parquet(quarantine)


def _not_int_sql(c):
    return (f"SELECT src_file, line_no, '{c}' AS column_name, 'not_integer' AS rule, \"{c}\" AS value "
            f"FROM ontime_records WHERE \"{c}\" IS NOT NULL AND \"{c}\" <> 'NA' "
            f"AND NOT regexp_full_match(\"{c}\", '-?[0-9]+')")


_REAL_DATE_SQL = ("try_strptime(lpad(CAST(Year AS VARCHAR), 4, '0') || '-' || lpad(CAST(Month AS VARCHAR), 2, '0') "
                  "|| '-' || lpad(CAST(DayofMonth AS VARCHAR), 2, '0'), '%Y-%m-%d')")

VALIDATE_FLIGHT_ROWS_SQL = " UNION ALL ".join(
    [_not_int_sql(c) for c in INTEGER_TEXT_COLUMNS]
    + ["""SELECT src_file, line_no, 'DayofMonth' AS column_name, 'bad_date' AS rule,
              CAST(Year AS VARCHAR) || '-' || CAST(Month AS VARCHAR) || '-' || CAST(DayofMonth AS VARCHAR) AS value
       FROM ontime_records WHERE """ + _REAL_DATE_SQL + """ IS NULL""",
       """SELECT src_file, line_no, 'DayOfWeek', 'bad_weekday', CAST(DayOfWeek AS VARCHAR)
       FROM ontime_records WHERE """ + _REAL_DATE_SQL + """ IS NOT NULL
          AND isodow(""" + _REAL_DATE_SQL + """) <> DayOfWeek"""]
    + [f"""SELECT src_file, line_no, '{c}', 'bad_flag', CAST("{c}" AS VARCHAR) FROM ontime_records
       WHERE "{c}" IS NULL OR "{c}" NOT IN (0, 1)""" for c in ["Cancelled", "Diverted"]])


def repeated_line_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery file: rows, distinct flight lines and the share of rows that
    repeat an earlier line of the same file.

    Only counts are asked for, so lines are compared by the SHA-256 of their values."""
    raw = read_table(spark, folder, RECORDS)
    line = F.unhex(F.sha2(pack([raw.schema[c] for c in FLIGHT_COLUMNS]), 256)).alias("line")
    kept = collapse_copies(raw.select("src_file", "line_no", line), ["src_file"], ["line"], "line_no")
    return kept.groupBy("src_file").agg(
        F.sum("n_copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_lines"),
        ((F.sum("n_copies") - F.count(F.lit(1))) / F.sum("n_copies")).alias("repeated_share"))


REPEATED_LINE_SHARE_SQL = f"""
WITH d AS ({DEDUPE_REPEATED_LINES_SQL})
SELECT src_file, CAST(sum(n_copies) AS BIGINT) AS n_rows, count(*) AS n_distinct_lines,
       CAST(sum(n_copies) - count(*) AS DOUBLE) / CAST(sum(n_copies) AS DOUBLE) AS repeated_share FROM d GROUP BY 1"""


_REVISED_COLUMNS = [c for c in FLIGHT_COLUMNS if c not in FLIGHT_IDENTITY]


def revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that a later delivery file changes in a flight already delivered.

    Applied in order to a flight's first version, its changes give its row in ``apply_revised_deliveries``."""
    return version_changes(read_table(spark, folder, RECORDS), FLIGHT_IDENTITY, "src_file", "loaded_at", "line_no", _REVISED_COLUMNS)


_KEY_SQL = ", ".join(f'"{c}"' for c in FLIGHT_IDENTITY)

REVISION_CHANGES_SQL = f"""
WITH v AS (SELECT *, row_number() OVER (PARTITION BY {_KEY_SQL}, src_file ORDER BY line_no DESC) AS r FROM ontime_records),
p AS (SELECT *, lag(src_file) OVER w AS old_file, {", ".join(f'CAST(lag("{c}") OVER w AS VARCHAR) AS "_{c}"' for c in _REVISED_COLUMNS)}
      FROM v WHERE r = 1 WINDOW w AS (PARTITION BY {_KEY_SQL} ORDER BY loaded_at, src_file))
""" + " UNION ALL ".join(
    f"""SELECT src_file, line_no, '{c}' AS column_name, old_file, "_{c}" AS old_value, CAST("{c}" AS VARCHAR) AS new_value
        FROM p WHERE old_file IS NOT NULL AND "_{c}" IS DISTINCT FROM CAST("{c}" AS VARCHAR)""" for c in _REVISED_COLUMNS)
