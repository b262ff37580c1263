"""Jobs over a drop folder of raw text flight files (one row per physical line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.numbers import number_rule
from tarmac.operators.inference import cast_inferred, column_levels, merged_levels, type_name
from tarmac.plans.layout import FLIGHT_COLUMNS, INTEGER_COLUMNS
from tarmac.plans.prepare import prepare
from tarmac.plans.sqltext import _DECIMAL, prepared_ctes
from tarmac.sources.files import NoMatchingFiles, write_parquet
from tarmac.sources.lines import (bad_lines, delimiter_counts, header_table, headers, name_matches,
                                  parse_by_header)
from tarmac.sources.storage import freeze, scratch_path
from tarmac.sources.tables import read_table

LINES = "ontime_lines"
DELIMITERS = [",", ";", "\t", "|"]


def drop_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES)


def matching_lines(lines: DataFrame) -> DataFrame:
    """Lines of ``*.csv.bz2`` files directly in the folder; fails when there is none."""
    picked = lines.where(name_matches(F.col("src_file")))
    if not picked.select("src_file").limit(1).collect():
        raise NoMatchingFiles("no *.csv.bz2 file directly in the drop folder")
    return picked


def compressed_folder_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every ``*.csv.bz2`` file directly in the drop folder."""
    return matching_lines(drop_lines(spark, folder))


_MATCH_SQL = "ends_with(src_file, '.csv.bz2') AND NOT contains(src_file, '/')"
COMPRESSED_FOLDER_SCAN_SQL = f"SELECT src_file, line_no, line FROM ontime_lines WHERE {_MATCH_SQL}"


def delimiter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and candidate delimiter: how many lines have each field count."""
    return delimiter_counts(drop_lines(spark, folder), DELIMITERS)


DELIMITER_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT src_file, '{d}' AS delimiter, CAST(length(line) - length(replace(line, '{d}', '')) + 1 AS INTEGER) "
    f"AS n_fields, count(*) AS n_lines FROM ontime_lines GROUP BY 1, 2, 3"
    for d in [",", ";", "\t", "|"])


def header_layout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's header compared with the standard flight layout."""
    return headers(drop_lines(spark, folder), FLIGHT_COLUMNS).select(
        "src_file", "status", "n_columns", "missing_columns")


_EXPECTED_SQL = "[" + ", ".join(f"'{c}'" for c in FLIGHT_COLUMNS) + "]"
_SORTED_SQL = "[" + ", ".join(f"'{c}'" for c in sorted(FLIGHT_COLUMNS)) + "]"

HEADER_LAYOUT_CHECK_SQL = f"""
WITH h AS (SELECT src_file, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM ontime_lines WHERE line_no = 1)
SELECT src_file,
       CASE WHEN f = {_EXPECTED_SQL} THEN 'standard'
            WHEN len(f) = 29 AND list_sort(f) = {_SORTED_SQL} THEN 'reordered' ELSE 'other' END AS status,
       CAST(len(f) AS INTEGER) AS n_columns,
       list_sort(list_filter({_EXPECTED_SQL}, lambda x: NOT list_contains(f, x))) AS missing_columns
FROM h"""


def bad_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of matching files that cannot become a flight row, with the reason."""
    return bad_lines(matching_lines(drop_lines(spark, folder)), FLIGHT_COLUMNS)


def _fields_sql(col: str) -> str:
    inner = (f"array_to_string(list_transform(string_split({col}, '\"'), "
             f"lambda x, i: CASE WHEN i % 2 = 0 THEN replace(x, ',', chr(1)) ELSE x END), '')")
    return f"list_transform(string_split({inner}, ','), lambda f: replace(f, chr(1), ','))"


_FIELDS_CTE = f"""
l AS (SELECT *, regexp_replace(line, '\\r$', '') AS t FROM ontime_lines),
h AS (SELECT src_file, {_fields_sql('t')} AS hf FROM l WHERE line_no = 1),
good AS (SELECT src_file, hf FROM h WHERE len(hf) = 29 AND list_sort(hf) = {_SORTED_SQL}),
d AS (SELECT src_file, line_no, line, {_fields_sql('t')} AS f FROM l WHERE line_no > 1 AND t <> '')"""

BAD_LINE_QUARANTINE_SQL = f"""
WITH {_FIELDS_CTE}
SELECT d.src_file, d.line_no,
       CASE WHEN g.src_file IS NULL THEN 'header' ELSE 'field_count' END AS reason,
       CAST(len(d.f) AS INTEGER) AS n_fields, d.line
FROM d LEFT JOIN good g USING (src_file)
WHERE {_MATCH_SQL.replace('src_file', 'd.src_file')} AND (g.src_file IS NULL OR len(d.f) <> 29)"""


def flight_lines(lines: DataFrame, keep_ragged: bool = True, header_rows: DataFrame | None = None) -> DataFrame:
    return parse_by_header(lines, FLIGHT_COLUMNS, keep_ragged=keep_ragged, header_rows=header_rows)


def parse_flight_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of every file with a flight header, split into the 29 text columns by header name."""
    return flight_lines(drop_lines(spark, folder)).select("src_file", "line_no", *FLIGHT_COLUMNS)


_PICK = ", ".join(
    f"CASE WHEN f[list_position(g.hf, '{c}')] <> '' THEN f[list_position(g.hf, '{c}')] END AS \"{c}\""
    for c in FLIGHT_COLUMNS)

PARSE_FLIGHT_LINES_SQL = f"""
WITH {_FIELDS_CTE}
SELECT d.src_file, d.line_no, {_PICK} FROM d JOIN good g USING (src_file)"""


def typed_drop_rows(parsed: DataFrame) -> DataFrame:
    """Parsed text rows with the integer columns read by the number rule."""
    return parsed.select("src_file", "line_no", *[
        number_rule(F.col(c)).alias(c) if c in INTEGER_COLUMNS else F.col(c) for c in FLIGHT_COLUMNS])


def good_rows(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """The good data lines of the matching drop-folder files as text columns; bad lines go to ``quarantine``."""
    lines = matching_lines(drop_lines(spark, folder))
    header_rows = header_table(lines, FLIGHT_COLUMNS)
    bad_lines(lines, FLIGHT_COLUMNS, header_rows).write.mode("overwrite").parquet(
        quarantine or scratch_path(spark, "drop-quarantine"))
    return flight_lines(lines, keep_ragged=False, header_rows=header_rows).drop("n_fields")


def ingest_drop_folder(spark: SparkSession, folder: str, out: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """Parse the matching drop-folder files by header, quarantine bad lines and
    write typed flight rows as Parquet; returns the written rows."""
    rows = typed_drop_rows(good_rows(spark, folder, quarantine))
    return write_parquet(rows, out or scratch_path(spark, "drop-rows"))


def _num_sql(expr: str) -> str:
    t = f"trim({expr})"
    dd = f"TRY_CAST({t} AS DOUBLE)"
    return (f"(CASE WHEN {expr} IS NULL OR {expr} = 'NA' OR NOT regexp_full_match({t}, '{_DECIMAL}') THEN NULL "
            f"WHEN {dd} > -2147483649 AND {dd} < 2147483648 THEN CAST(trunc({dd}) AS INTEGER) END)")


INGEST_DROP_FOLDER_SQL = f"""
WITH p AS ({PARSE_FLIGHT_LINES_SQL.replace('FROM d JOIN good g USING (src_file)', 'FROM d JOIN good g USING (src_file) WHERE len(d.f) = 29 AND ' + _MATCH_SQL.replace('src_file', 'd.src_file'))})
SELECT src_file, line_no, {", ".join(_num_sql(f'"{c}"') + f' AS "{c}"' if c in INTEGER_COLUMNS else f'"{c}"' for c in FLIGHT_COLUMNS)}
FROM p"""


def prepare_drop_folder(spark: SparkSession, folder: str, out: str | None = None, quarantine: str | None = None) -> DataFrame:
    """The drop folder's flights as the gap-free, all-numeric modelling table, each file prepared with its own
    statistics; bad lines are quarantined and the table is written as Parquet, replacing earlier output."""
    prepared, _ = prepare(good_rows(spark, folder, quarantine), by=("src_file",))
    return write_parquet(prepared, out or scratch_path(spark, "drop-prepared"))


GOOD_ROWS_SQL = INGEST_DROP_FOLDER_SQL[INGEST_DROP_FOLDER_SQL.index("(") + 1:INGEST_DROP_FOLDER_SQL.rindex(")\nSELECT")]

PREPARE_DROP_FOLDER_SQL = f"WITH {prepared_ctes(f'({GOOD_ROWS_SQL})', per_file=True)}\nSELECT * FROM prepared"


def csv_scan(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Read the drop folder's files with inferred types and report them, per file and column.

    ``file_type`` fits the file's values and ``folder_type`` those of all files, where an ``NA`` makes a column text;
    ``value_type`` fits all values but ``NA``.  The rows of all files are written to ``out``, typed by ``value_type``."""
    rows = freeze(good_rows(spark, folder))
    per_file = freeze(column_levels(rows, FLIGHT_COLUMNS, by=["src_file"]))
    overall = merged_levels(per_file).select("column_name", type_name(F.col("level")).alias("folder_type"),
                                             type_name(F.col("value_level")).alias("value_type")).collect()
    value_types = {r.column_name: r.value_type for r in overall}
    write_parquet(cast_inferred(rows, value_types), out or scratch_path(spark, "drop-typed"))
    if not overall:
        return per_file.selectExpr("src_file", "column_name", "'' as file_type", "'' as folder_type", "'' as value_type")
    # One row per column, so small whatever the folder holds.
    types = F.broadcast(spark.createDataFrame(overall))
    return per_file.join(types, "column_name").select(
        "src_file", "column_name", type_name(F.col("level")).alias("file_type"), "folder_type", "value_type")


def _type_sql(value: str) -> str:
    fits = [f"regexp_full_match(trim({value}), '[+-]?[0-9]+') AND TRY_CAST(trim({value}) AS {t}) IS NOT NULL" for t in ("INTEGER", "BIGINT")]
    fits.append(f"regexp_full_match(trim({value}), '{_DECIMAL}') AND coalesce(isfinite(TRY_CAST(trim({value}) AS DOUBLE)), false)")
    tests = " ".join(f"WHEN bool_and({fit}) FILTER ({value} IS NOT NULL) THEN '{t}'" for fit, t in zip(fits, ["int", "bigint", "double"]))
    return f"CASE {tests} ELSE 'string' END"


CSV_SCAN_SQL = f"""
WITH good AS ({GOOD_ROWS_SQL}),
v AS ({" UNION ALL ".join(f"SELECT src_file, '{c}' AS column_name, {c} AS v, nullif({c}, 'NA') AS k FROM good" for c in FLIGHT_COLUMNS)}),
files AS (SELECT src_file, column_name, {_type_sql('v')} AS file_type FROM v GROUP BY 1, 2),
folder AS (SELECT column_name, {_type_sql('v')} AS folder_type, {_type_sql('k')} AS value_type FROM v GROUP BY 1)
SELECT * FROM files JOIN folder USING (column_name)"""
