"""Projection, filtering and typing steps.

Every function is ``DataFrame -> DataFrame`` and builds one projection or
filter, so Catalyst collapses a chain of them into a single scan stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from tarmac.functions.numbers import MISSING_TEXT, null_sentinel, number_rule


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the named columns; names that are absent are ignored."""
    present = set(df.columns)
    return df.drop(*[c for c in columns if c in present])


def sentinel_to_null(df: DataFrame, sentinel: str = MISSING_TEXT,
                     skip: Sequence[str] = ()) -> DataFrame:
    """Turn the exact sentinel text into null in every string column (case-sensitive)."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType) and field.name not in skip:
            cols.append(null_sentinel(F.col(field.name), sentinel).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def cast_by_role(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                 keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` unchanged, ``numeric`` as int by the number rule and
    ``categorical`` as text with the missing-value spelling turned into null.

    Unreadable numbers become null instead of failing the job.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [F.col(c) for c in keep]
    cols += [number_rule(F.col(c), types.get(c)).alias(c) for c in numeric]
    cols += [null_sentinel(F.col(c).cast("string")).alias(c) for c in categorical]
    return df.select(*cols)


def labelled_rows(df: DataFrame, label: str) -> DataFrame:
    """Keep rows whose (already typed) label is not null."""
    return df.where(F.col(label).isNotNull())


def complete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no null in ``columns`` (all columns by default)."""
    return df.dropna(how="any", subset=list(columns) if columns else None)


def select_by_type(df: DataFrame) -> DataFrame:
    """One row per column: position, name, simple type name and type flags.

    Depends only on the schema; no job runs.
    """
    spark = df.sparkSession
    rows = []
    for pos, field in enumerate(df.schema.fields):
        name = field.dataType.simpleString()
        rows.append((pos, field.name, name, isinstance(field.dataType, StringType),
                     isinstance(field.dataType, (IntegerType, LongType))))
    schema = ("position int, column_name string, type_name string, "
              "is_string boolean, is_integer boolean")
    return spark.createDataFrame(rows, schema)


def columns_of_type(df: DataFrame, kind: str) -> list[str]:
    """Names of the columns that are 'string', 'numeric' (not string), or 'integer'."""
    out = []
    for f in df.schema.fields:
        is_str = isinstance(f.dataType, StringType)
        if kind == "string" and is_str:
            out.append(f.name)
        elif kind == "numeric" and not is_str:
            out.append(f.name)
        elif kind == "integer" and isinstance(f.dataType, (IntegerType, LongType)):
            out.append(f.name)
    return out


def fill_constant(df: DataFrame, value: str, columns: Sequence[str]) -> DataFrame:
    """Fill nulls of the given text columns with a constant."""
    return df.fillna(value, subset=list(columns))


def align_union(first: DataFrame, *others: DataFrame, allow_missing: bool = False) -> DataFrame:
    """UNION ALL by column name onto ``first``'s layout: duplicates stay, extra
    columns are dropped, and a missing column is an error unless allowed, in
    which case it is null.  Values are cast to ``first``'s types."""
    target = first.schema
    out = first
    for other in others:
        present = set(other.columns)
        missing = [f.name for f in target.fields if f.name not in present]
        if missing and not allow_missing:
            raise ValueError(f"columns missing from appended table: {missing}")
        cols = [(F.col(f.name).cast(f.dataType) if f.name in present
                 else F.lit(None).cast(f.dataType)).alias(f.name) for f in target.fields]
        out = out.unionByName(other.select(*cols))
    return out


def constant_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """Columns holding one distinct value, null counted as a value (so all-null is
    constant and ``{5, null}`` is not).  One aggregate: a column is constant when
    its min equals its max and it is either all null or has no null."""
    columns = list(columns or df.columns)
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c)
        aggs += [F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}"), F.count(v).alias(f"_n{i}")]
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs).collect()[0]
    out = []
    for i, c in enumerate(columns):
        n, rows = row[f"_n{i}"], row["_rows"]
        if rows and (n == 0 or (n == rows and row[f"_lo{i}"] == row[f"_hi{i}"])):
            out.append(c)
    return out


def drop_constant(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Drop the constant columns; returns the table and the dropped names, so the
    same columns can be dropped from new rows later.  An empty table keeps its columns."""
    dropped = constant_columns(df, columns)
    return df.drop(*dropped), dropped
