"""Reading numbers out of delivered text.

Delivered flight files spell a missing value as the exact text ``NA`` and
carry occasional junk ("", "na", "-", "x", "N/A", " 12", "7.5", "1e2").  The
*number rule* used across the library turns such text into an ``int``:

* null or exactly ``NA`` -> null
* otherwise surrounding spaces are trimmed and the rest must be a finite
  decimal number (optional sign, optional fraction, optional exponent);
  it is truncated toward zero ('7.5' -> 7, '-3.0' -> -3, '1e2' -> 100)
* anything else, or a value outside the 32-bit range -> null

Everything is a built-in expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, NumericType, StringType

MISSING_TEXT = "NA"

# A finite decimal: sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  No "inf"/"nan" words.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# An integer as written by the delivery format: optional minus, digits only.
INTEGER_TEXT_PATTERN = r"^-?[0-9]+\z"


def is_missing(c: Column) -> Column:
    """True when the value is null or the exact missing-value text."""
    return c.isNull() | (c.cast("string") == F.lit(MISSING_TEXT))


def null_sentinel(c: Column, sentinel: str = MISSING_TEXT) -> Column:
    """The value, with the exact sentinel text turned into null."""
    return F.when(c == F.lit(sentinel), F.lit(None).cast(StringType())).otherwise(c)


def number_rule(c: Column, source_type: DataType | None = None) -> Column:
    """Apply the number rule to a column, returning an ``int`` column.

    ``source_type`` is the column's current type when known: integer columns
    pass through, other numeric columns are truncated, strings are parsed.
    """
    if source_type is not None and isinstance(source_type, IntegerType):
        return c
    if source_type is not None and isinstance(source_type, NumericType):
        return c.cast("double").try_cast("int")
    # Each value is named twice only; null and ``NA`` do not match the pattern.
    trimmed = F.trim(c.cast("string"))
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double")).try_cast("int")


def is_integer_text(c: Column) -> Column:
    """True when text is an optional '-' followed by digits and nothing else."""
    return c.rlike(INTEGER_TEXT_PATTERN)
