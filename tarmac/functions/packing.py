"""Many short columns as one text, so that rows take less room where they are sorted and moved.

A row spends eight bytes or more on every column, and sixteen on a short text.  Packed, it spends the text and one separator.
Packing is exact: nulls, empty texts and any character come back as they were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

SEPARATOR, ESCAPE = "\x1f", "\x1e"


def pack(fields: Sequence[StructField]) -> Column:
    """The text and whole-number columns named by ``fields`` as one text, never null; equal for equal values only, with nulls equal."""
    def one(field: StructField) -> Column:
        text = F.col(field.name).cast("string")
        if field.dataType == StringType():
            marked = F.replace(F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE + "0")), F.lit(SEPARATOR), F.lit(ESCAPE + "1"))
            # Bytes that are no characters would not survive the split.
            text = F.when(F.is_valid_utf8(text), marked).otherwise(F.concat(F.lit(ESCAPE + "x"), F.hex(text.cast("binary"))))
        return F.coalesce(text, F.lit(ESCAPE))  # alone it stands for null
    return F.concat_ws(SEPARATOR, *map(one, fields))


def unpack(text: Column, fields: Sequence[StructField]) -> dict[str, Column]:
    """By name, the columns that ``pack`` put into ``text``."""
    parts = F.split(text, SEPARATOR, -1)

    def one(place: int, field: StructField) -> Column:
        part = F.get(parts, F.lit(place))
        value = part
        if field.dataType == StringType():
            marked = F.replace(F.replace(part, F.lit(ESCAPE + "1"), F.lit(SEPARATOR)), F.lit(ESCAPE + "0"), F.lit(ESCAPE))
            value = F.when(part.startswith(ESCAPE + "x"), F.unhex(F.substring(part, 3, 2**31 - 1)).cast("string")).otherwise(marked)
        return F.when(part != ESCAPE, value).cast(field.dataType)
    return {field.name: one(i, field) for i, field in enumerate(fields)}
