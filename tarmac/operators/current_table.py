"""A stored table with one row per key, kept up to date by merging deliveries into it.

The table is plain Parquet in partition folders.  A delivery of new keys is appended; only partitions
in which it replaces rows are written anew.  Their new content is complete in a staging folder before
the table is touched, so a merge that was stopped half-way is finished by the next one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.operators.deliveries import latest_per_key


def stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None where there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_into_table(batch: DataFrame, table: str, staging: str, key: Sequence[str],
                     precedence: Sequence[str], partitions: Sequence[str]) -> DataFrame:
    """Merge ``batch`` into the table at ``table`` and return the table.

    Of all rows with the same ``key`` (nulls equal), the one greatest in ``precedence`` stays.
    ``partitions`` are those key columns that name the partition folders.  Rows that the table already
    holds, or holds in a later version, change nothing, so a batch can be merged again at any time.
    Pass the same ``staging`` folder to every merge into a table, and run one merge at a time."""
    spark, schema = batch.sparkSession, batch.schema
    months = StructType([schema[p] for p in partitions])
    unfinished, rows, changes = f"{staging}/unfinished", f"{staging}/rows", f"{staging}/changes"

    interrupted = stored(spark, unfinished, months)
    if interrupted is not None and interrupted.head():
        replace_partitions(spark.read.schema(schema).parquet(rows), table, partitions)
        spark.createDataFrame([], months).write.mode("overwrite").parquet(unfinished)

    incoming = latest_per_key(batch, key, precedence)
    current = stored(spark, table, schema)
    if current is None:
        append_rows(incoming, table, partitions)
        return stored(spark, table, schema)

    touched = batch.select(*partitions).distinct().collect()
    current = current.where(_among(touched, partitions))
    held = current.select(*[F.col(k).alias(f"_held_{k}") for k in key], F.struct(*precedence).alias("_held"))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_held_{k}")) for k in key])
    (incoming.join(held, same, "left").withColumn("_new", F.col("_held").isNull())
     .where(F.col("_new") | (F.struct(*precedence) > F.col("_held"))).select(*schema.names, "_new")
     .write.mode("overwrite").parquet(changes))
    changed = spark.read.parquet(changes)

    replaced = changed.where("not _new").select(*partitions).distinct().collect()
    rewrite = _among(replaced, partitions)
    if replaced:
        merged = current.where(rewrite).unionByName(changed.where(rewrite).drop("_new"))
        latest_per_key(merged, key, precedence).write.mode("overwrite").parquet(rows)
        spark.createDataFrame(replaced, months).coalesce(1).write.mode("overwrite").parquet(unfinished)
        replace_partitions(spark.read.schema(schema).parquet(rows), table, partitions)
        spark.createDataFrame([], months).write.mode("overwrite").parquet(unfinished)
    append_rows(changed.where(~rewrite).drop("_new"), table, partitions)
    return stored(spark, table, schema)


def replace_partitions(rows: DataFrame, table: str, partitions: Sequence[str]) -> None:
    """Put ``rows`` in the place of the partitions of ``table`` that they belong to."""
    (rows.hint("rebalance", *partitions).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(table))


def append_rows(rows: DataFrame, table: str, partitions: Sequence[str]) -> None:
    """Add ``rows`` to ``table``, in few files for each partition."""
    rows.hint("rebalance", *partitions).write.mode("append").partitionBy(*partitions).parquet(table)


def _among(values: Sequence[Row], columns: Sequence[str]) -> Column:
    """Whether ``columns`` hold one of some values; a literal filter, which prunes partition folders."""
    matches = [reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(v[c])) for c in columns]) for v in values]
    return reduce(Column.__or__, matches, F.lit(False))
