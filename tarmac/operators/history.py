"""What each row could have known of earlier rows.

Both operators look back in time only: a later row never changes what an earlier one gets.  Neither gathers
a key's rows in one task.  Rows are first summed per key and moment, or per key and period, and only
these sums run over the whole time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seen_before(rows: DataFrame, by: Sequence[str], moment: str, value: str, count: str, mean: str) -> DataFrame:
    """Add ``count`` and ``mean``: how many rows of the same ``by`` came strictly before this one's ``moment``, and
    the mean of their ``value`` (null if there are none).

    Rows of one moment don't count for each other.  Rows with a null in ``by``, ``moment`` or ``value`` get
    nulls and count for nobody."""
    full = F.lit(True)
    for c in [*by, moment, value]:
        full = full & F.col(c).isNotNull()
    sums = rows.where(full).groupBy(*by, moment).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    earlier = Window.partitionBy(*by).orderBy(moment).rowsBetween(Window.unboundedPreceding, -1)
    running = sums.select(*by, moment, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias(count), F.sum("_s").over(earlier).alias("_s"))
    running = running.withColumn(mean, F.try_divide(F.col("_s"), F.col(count))).drop("_s")
    known = rows.where(full).join(running, [*by, moment]).select(*rows.columns, count, mean)
    return known.unionByName(rows.where(~full), allowMissingColumns=True)


def last_before(rows: DataFrame, by: str, asked: str, happened: str, identity: Sequence[str], carry: Sequence[str],
                period: int, name: str = "last") -> DataFrame:
    """Add ``name``: of the other rows with the same ``by`` that ``happened`` no later than this row ``asked``, the last.

    It is a struct of ``happened``, ``identity`` and ``carry``; of rows that happened together the greatest in
    ``identity`` wins, and null means that there is none.  A row with a null ``asked`` finds nothing, one with a null
    ``happened`` is never found, and a null ``by`` matches nothing.

    Times are whole numbers.  Each stretch of ``period`` of them is searched on its own, and what was last when it
    began is found from one row per stretch, so a ``by`` with very many rows is spread over its periods."""
    own = F.struct(*identity)
    event = F.struct(happened, *identity, *carry)
    happenings = rows.where(F.col(by).isNotNull() & F.col(happened).isNotNull()).select(
        F.col(by).alias("_by"), F.col(happened).alias("_at"), F.lit(0).alias("_kind"), own.alias("_id"), event.alias("_event"))
    questions = rows.where(F.col(by).isNotNull() & F.col(asked).isNotNull()).select(
        F.col(by).alias("_by"), F.col(asked).alias("_at"), F.lit(1).alias("_kind"), own.alias("_id"), F.lit(None).cast(happenings.schema["_event"].dataType).alias("_event"))
    both = happenings.union(questions).withColumn("_period", F.floor(F.col("_at") / period))
    order = Window.partitionBy("_by", "_period").orderBy("_at", "_kind", "_id")
    # Each happening remembers the one before it, in case a row would otherwise find itself.
    before = F.last("_event", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    both = both.withColumn("_pair", F.when(F.col("_kind") == 0, F.struct("_event", before.alias("before"))))
    found = both.withColumn("_near", F.last("_pair", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))

    ends = (found.where("_kind = 0").groupBy("_by", "_period")
            .agg(F.max(F.struct("_at", "_id", "_pair"))["_pair"].alias("_pair"), F.lit(True).alias("_end")))
    periods = found.select("_by", "_period").distinct().join(ends, ["_by", "_period"], "left")
    past = Window.partitionBy("_by").orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    earlier = periods.withColumn("_far", F.last("_pair", ignorenulls=True).over(past))
    # The last happening of a period that holds no other one has its predecessor in a period before.
    older = F.last(F.when(F.col("_pair").isNotNull(), F.struct(F.coalesce("_pair.before", "_far._event").alias("e"))), ignorenulls=True).over(past)
    earlier = earlier.select("_by", "_period", F.col("_far._event").alias("_far"), older["e"].alias("_older"))

    answers = found.where("_kind = 1").join(earlier, ["_by", "_period"])
    near, near_before = F.col("_near._event"), F.coalesce("_near.before", "_far")
    itself = lambda e: F.struct(*[e[c] for c in identity]) == F.col("_id")
    best = (F.when(near.isNotNull(), F.when(itself(near), near_before).otherwise(near))
            .when(F.col("_far").isNotNull() & itself(F.col("_far")), F.col("_older")).otherwise(F.col("_far")))
    answers = answers.select(*[F.col(f"_id.{c}").alias(c) for c in identity], best.alias(name))
    return rows.join(answers, list(identity), "left")
