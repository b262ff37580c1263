"""Handling repeated and revised deliveries.

Both operators are aggregations, never windows: a group of copies or of
revisions of one flight is reduced with partial (map-side) aggregation, so a
key holding a third of all rows is combined inside each task before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tarmac.functions.packing import pack, unpack


def collapse_copies(df: DataFrame, scope: Sequence[str], compare: Sequence[str],
                    order_col: str, count_name: str = "n_copies") -> DataFrame:
    """One row per group of rows equal in ``scope`` + ``compare`` (nulls equal),
    identified by the group's smallest ``order_col``, with the group size.

    Columns outside those are taken from the group (they must agree within a group)."""
    keys = list(scope) + list(compare)
    others = [c for c in df.columns if c not in keys and c != order_col]
    return (df.groupBy(*keys)
            .agg(F.min(order_col).alias(order_col), F.count(F.lit(1)).alias(count_name),
                 *[F.first(c, ignorenulls=False).alias(c) for c in others])
            .select(*[c for c in df.columns], count_name))


def latest_per_key(df: DataFrame, key: Sequence[str], precedence: Sequence[str]) -> DataFrame:
    """One row per ``key`` (nulls equal): the row greatest in ``precedence``
    (compared left to right).  Used to let later deliveries override earlier ones.

    Reducing with ``max`` of a struct is associative and idempotent: merging
    the same file twice, or in any grouping, gives the same table."""
    key = list(key)
    rest = [c for c in df.columns if c not in key and c not in precedence]
    packed = F.struct(*[F.col(c) for c in precedence], *[F.col(c) for c in rest]).alias("_w")
    reduced = df.groupBy(*key).agg(F.max(packed).alias("_w"))
    return reduced.select(*[F.col(f"_w.{c}").alias(c) if c not in key else F.col(c) for c in df.columns])


def merge_latest(current: DataFrame, incoming: DataFrame, key: Sequence[str],
                 precedence: Sequence[str]) -> DataFrame:
    """Upsert ``incoming`` into ``current`` by ``key``; the later row wins."""
    return latest_per_key(current.unionByName(incoming), key, precedence)


def version_changes(df: DataFrame, key: Sequence[str], file: str, landed: str, line: str, compare: Sequence[str]) -> DataFrame:
    """Every value that a later file changes in a row already delivered under the same ``key`` (nulls equal).

    A key's versions are the files that hold it, in order of ``landed`` and ``file``; of several rows in one file only
    that with the greatest ``line`` counts.  Each version is compared with the one before, as text and exactly.
    Returns ``file``, ``line`` (of the newer version), ``column_name``, ``old_file``, ``old_value``, ``new_value``.

    Rows are reduced to one per key and file before they meet, so a key has as many as there are files at most."""
    texts = [StructField(c, StringType()) for c in compare]
    versions = df.groupBy(*key, file).agg(F.max(F.struct(F.col(line), F.col(landed), pack(texts).alias("values"))).alias("_v"))
    earlier = Window.partitionBy(*key).orderBy(f"_v.{landed}", file)
    pairs = versions.select(file, "_v", F.lag(F.struct(F.col(file).alias("file"), "_v.values")).over(earlier).alias("_old"))
    old, new = unpack(F.col("_old.values"), texts), unpack(F.col("_v.values"), texts)
    both = F.array(*[F.struct(F.lit(c).alias("column_name"), old[c].alias("old_value"), new[c].alias("new_value")) for c in compare])
    changed = F.filter(both, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return (pairs.where(F.col("_old.values") != F.col("_v.values"))
            .select(file, F.col(f"_v.{line}").alias(line), F.col("_old.file").alias("old_file"), F.explode(changed).alias("_c"))
            .select(file, line, "_c.column_name", "old_file", "_c.old_value", "_c.new_value"))
