"""Types of text columns, inferred as an aggregate.

The type of a set of values is the narrowest of ``TYPES`` that fits them all.  Each value has a level, its
narrowest type's position in that list, and a set's level is the greatest of them, so the types of many
files, tasks or groups merge by taking the greatest again.  Nothing is read twice: one scan types every column
per file, and the files' levels give those of the whole folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numbers import DECIMAL_PATTERN, MISSING_TEXT

#: From narrow to wide.  Each holds all values of those before it; ``string`` holds everything.
TYPES = ["int", "bigint", "double", "string"]

_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"


def type_level(value: Column) -> Column:
    """Position in ``TYPES`` of the narrowest type that fits a text, spaces around it aside; null for null.

    Whole numbers are ``int`` or ``bigint`` by their range; other finite decimals, an exponent allowed, and
    whole numbers beyond 64 bits are ``double``."""
    text = F.trim(value)
    whole = text.rlike(_WHOLE_NUMBER)
    finite = text.rlike(DECIMAL_PATTERN) & (F.abs(text.try_cast("double")) < float("inf"))
    return (F.when(value.isNull(), F.lit(None).cast("int"))
            .when(whole & text.try_cast("int").isNotNull(), 0)
            .when(whole & text.try_cast("bigint").isNotNull(), 1)
            .when(finite, 2).otherwise(3))


def column_levels(rows: DataFrame, columns: Sequence[str], by: Sequence[str] = (), missing: str = MISSING_TEXT) -> DataFrame:
    """Per group and column: ``level`` of all values, and ``value_level`` of those that aren't exactly ``missing``.

    A level is null where there is no such value."""
    stated = [F.max(type_level(F.col(c))).alias(f"_a{i}") for i, c in enumerate(columns)]
    known = [F.max(F.when(F.col(c) != missing, type_level(F.col(c)))).alias(f"_k{i}") for i, c in enumerate(columns)]
    wide = rows.groupBy(*by).agg(*stated, *known)
    long = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_a{i}").alias("level"), F.col(f"_k{i}").alias("value_level"))
                               for i, c in enumerate(columns)]))
    return wide.select(*by, long.alias("_c")).select(*by, "_c.*")


def merged_levels(levels: DataFrame) -> DataFrame:
    """The levels per column over all groups of ``column_levels``."""
    return levels.groupBy("column_name").agg(F.max("level").alias("level"), F.max("value_level").alias("value_level"))


def type_name(level: Column) -> Column:
    """The type at a level; ``string`` where no value gave one."""
    return F.get(F.array(*[F.lit(t) for t in TYPES]), F.coalesce(level, F.lit(len(TYPES) - 1)))


def cast_inferred(rows: DataFrame, types: Mapping[str, str], missing: str = MISSING_TEXT) -> DataFrame:
    """Text columns cast to inferred types, other columns as they are.

    In a number column, exactly ``missing`` becomes null; text columns keep every value as written."""
    def cast(name):
        if types.get(name, "string") == "string":
            return F.col(name)
        return F.trim(F.nullif(F.col(name), F.lit(missing))).cast(types[name]).alias(name)

    return rows.select(*[cast(c) for c in rows.columns])
