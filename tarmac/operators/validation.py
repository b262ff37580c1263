"""Row checks for a quarantine table.

Rows that pass every check go on unchanged; the violations of the others are
built as an array of structs and exploded into one row each.  No join, no
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Check:
    """A rule that a row breaks where ``broken`` is true (null is fine), and the value that shows it."""

    broken: Column
    column: str
    rule: str
    value: Column

    @property
    def violation(self) -> Column:
        return F.when(self.broken, F.struct(F.lit(self.column).alias("column_name"), F.lit(self.rule).alias("rule"),
                                            self.value.cast("string").alias("value")))


def integer_text_checks(columns: Sequence[str]) -> list[Check]:
    """'not_integer': a non-null, non-``NA`` value that is not '-'? digits."""
    return [Check(~F.col(c).cast("string").rlike(r"^(-?[0-9]+|NA)\z"), c, "not_integer", F.col(c)) for c in columns]


def date_checks(year: str, month: str, day: str, weekday: str) -> list[Check]:
    """'bad_date' when (year, month, day) is not a Gregorian date; 'bad_weekday'
    when it is but the ISO weekday (1 Monday .. 7 Sunday) differs."""
    y, m, d = F.col(year).cast("int"), F.col(month).cast("int"), F.col(day).cast("int")
    first = F.when(y.between(1, 9999) & m.between(1, 12), F.make_date(y, m, F.lit(1)))
    real = F.coalesce(d.between(1, F.dayofmonth(F.last_day(first))), F.lit(False))
    text = F.concat_ws("-", F.col(year).cast("string"), F.col(month).cast("string"), F.col(day).cast("string"))
    iso = F.weekday(F.date_add(first, d - 1)) + 1
    return [Check(~real, day, "bad_date", text),
            Check(F.when(real, ~F.col(weekday).cast("int").eqNullSafe(iso)), weekday, "bad_weekday", F.col(weekday))]


def flag_checks(columns: Sequence[str]) -> list[Check]:
    """'bad_flag': a 0/1 flag holding anything else (or nothing)."""
    return [Check(~F.coalesce(F.col(c).cast("string").isin("0", "1"), F.lit(False)), c, "bad_flag", F.col(c)) for c in columns]


@dataclass
class Checked:
    violations: DataFrame
    clean: DataFrame


def check_rows(df: DataFrame, checks: Sequence[Check], key: Sequence[str]) -> Checked:
    """Split ``df`` into one row per violation (``key..., column_name, rule, value``)
    and the rows without any violation, unchanged."""
    # Most rows are clean: a plain condition settles them, and lists are built for the others only.
    broken = F.coalesce(reduce(Column.__or__, [c.broken for c in checks]), F.lit(False))
    found = F.filter(F.array(*[c.violation for c in checks]), lambda v: v.isNotNull())
    violations = df.where(broken).select(*key, F.explode(found).alias("_v")).select(*key, "_v.column_name", "_v.rule", "_v.value")
    return Checked(violations, df.where(~broken))
