"""Raw text lines of a drop folder, before any parsing.

A drop folder is read as one row per physical line (``src_file, line_no,
line``); these operators pick files by name, audit delimiters, check headers
and split lines into fields -- all as column expressions over the lines,
with each file's header joined back as a small per-file table.

Field splitting: a trailing carriage return is dropped, fields are split at
commas except inside double quotes, and the quotes are removed.  It works by
splitting at quotes, protecting commas in the odd (quoted) pieces, and
splitting the rejoined text at commas -- linear in the line length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import join_small
from tarmac.sources.storage import freeze

_PROTECT = "\u0001"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split at ``sep`` outside double quotes; quotes are removed."""
    pieces = F.split(line, '"', -1)
    protected = F.transform(pieces, lambda x, i: F.when(i % 2 == 1, F.replace(x, F.lit(sep), F.lit(_PROTECT)))
                            .otherwise(x))
    fields = F.split(F.array_join(protected, ""), _literal_regex(sep), -1)
    return F.transform(fields, lambda f: F.replace(f, F.lit(_PROTECT), F.lit(sep)))


def _literal_regex(sep: str) -> str:
    return "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep


def plain_fields(line: Column, sep: str = ",") -> Column:
    """Split at every ``sep``, quotes not special."""
    return F.split(line, _literal_regex(sep), -1)


def name_matches(src_file: Column, suffix: str = ".csv.bz2") -> Column:
    """True for a file directly in the folder (no '/') whose name ends with ``suffix``."""
    return src_file.endswith(F.lit(suffix)) & ~src_file.contains("/")


def delimiter_counts(lines: DataFrame, delimiters: Sequence[str]) -> DataFrame:
    """Per file, delimiter and field count (occurrences + 1, quotes not special): lines having it."""
    d = F.explode(F.array(*[F.lit(x) for x in delimiters])).alias("delimiter")
    per = lines.select("src_file", "line", d)
    n = (F.length("line") - F.length(F.replace(F.col("line"), F.col("delimiter"), F.lit("")))) \
        / F.length("delimiter") + 1
    return (per.groupBy("src_file", "delimiter", n.cast("int").alias("n_fields"))
            .agg(F.count(F.lit(1)).alias("n_lines")))


def headers(lines: DataFrame, expected: Sequence[str], quoted: bool = False) -> DataFrame:
    """One row per file from its line 1: ``src_file, header`` (fields), ``status``
    ('standard', 'reordered', 'other'), ``n_columns`` and sorted ``missing_columns``.

    Only line 1 of each file is read, so the result has one small row per file."""
    first = lines.where(F.col("line_no") == 1)
    text = strip_cr(F.col("line"))
    fields = split_fields(text) if quoted else plain_fields(text)
    exp = F.array(*[F.lit(c) for c in expected])
    exp_sorted = F.array(*[F.lit(c) for c in sorted(expected)])
    h = first.select("src_file", fields.alias("header"))
    status = (F.when(F.col("header") == exp, "standard")
              .when((F.size("header") == len(expected)) & (F.array_sort("header") == exp_sorted), "reordered")
              .otherwise("other"))
    return h.select("src_file", "header", status.alias("status"), F.size("header").cast("int").alias("n_columns"),
                    F.array_sort(F.array_except(exp, F.col("header"))).alias("missing_columns"))


def header_table(lines: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Quote-aware headers of every file, checkpointed: one small row per file,
    shared by the parsing and the quarantine of the same lines."""
    return freeze(headers(lines, expected, quoted=True))


def parse_by_header(lines: DataFrame, expected: Sequence[str], keep_ragged: bool = True,
                    header_rows: DataFrame | None = None) -> DataFrame:
    """Data lines (after line 1, non-empty) of files whose header holds exactly the
    expected names in some order, as ``src_file, line_no, n_fields, <name>...``
    text columns assigned by the file's own header.  Missing trailing fields and
    empty fields are null; extra fields are ignored.  With ``keep_ragged=False``
    lines without exactly ``len(expected)`` fields are left out."""
    h = header_rows if header_rows is not None else header_table(lines, expected)
    h = h.where(F.col("status") != "other")
    positions = h.select("src_file", *[
        F.array_position(F.col("header"), F.lit(c)).cast("int").alias(f"_p{i}") for i, c in enumerate(expected)])
    data = data_lines(lines)
    rows = join_small(data, positions, ["src_file"], how="inner")
    fields = rows.withColumn("_f", split_fields(strip_cr(F.col("line"))))
    if not keep_ragged:
        fields = fields.where(F.size("_f") == len(expected))
    cols = []
    for i, c in enumerate(expected):
        v = F.try_element_at(F.col("_f"), F.col(f"_p{i}"))
        cols.append(F.when(v != "", v).alias(c))
    return fields.select("src_file", "line_no", F.size("_f").cast("int").alias("n_fields"), *cols)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty once a trailing carriage return is dropped."""
    return lines.where((F.col("line_no") > 1) & (strip_cr(F.col("line")) != ""))


def bad_lines(lines: DataFrame, expected: Sequence[str], header_rows: DataFrame | None = None) -> DataFrame:
    """Data lines that cannot become a row: every line of a file whose header is
    not the expected names in some order ('header'), otherwise lines with another
    field count ('field_count').  ``src_file, line_no, reason, n_fields, line``."""
    h = header_rows if header_rows is not None else header_table(lines, expected)
    h = h.select("src_file", (F.col("status") == "other").alias("_bad_header"))
    data = data_lines(lines)
    rows = join_small(data, h, ["src_file"], how="left")
    n = F.size(split_fields(strip_cr(F.col("line")))).cast("int")
    reason = (F.when(F.coalesce(F.col("_bad_header"), F.lit(True)), "header")
              .when(n != len(expected), "field_count"))
    return (rows.select("src_file", "line_no", reason.alias("reason"), n.alias("n_fields"), "line")
            .where(F.col("reason").isNotNull()))
