"""The prepared flight table kept up to date with a folder of delivery files, by preparing only what is new.

Below its folder the table keeps, for every refresh, a list of the files it stands for and the rows of the files
prepared then.  Nothing written is ever changed: a refresh adds rows for new files and then a new list, and a
reader takes the rows that the latest list names.  So a refresh that was stopped half-way leaves the table as it was.

A file's rows hold its own mean values and airport tiers.  What depends on all files, namely which columns are too
sparse to keep and what fills a column that a file lacks altogether, is worked out on reading, from the sums in the list.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.current_table import stored
from tarmac.operators.features import frequency_dictionary
from tarmac.operators.imputation import column_stats, fill_values_from_row, per_group_fills, rollup_stats, sparse_columns
from tarmac.operators.joins import join_small
from tarmac.plans.ingest import CSV_ROW_KEY, read_delivered_csv
from tarmac.plans.layout import (IMPUTED_NUMERIC, KEPT_CATEGORICAL, KEPT_NUMERIC, LABEL, ROW_KEY, SPARSE_DENOMINATOR,
                                 SPARSE_NUMERATOR)
from tarmac.plans.prepare import MISSING_AIRPORT, FittedPreparation, labelled_flights
from tarmac.sources.files import NoMatchingFiles, list_files
from tarmac.sources.storage import freeze

_COUNTED = KEPT_CATEGORICAL + [LABEL]
_STATS = ["n_rows", *[f"{c}__{part}" for c in IMPUTED_NUMERIC for part in ("n", "sum")], *[f"{c}__n" for c in _COUNTED]]

#: What is kept of each file: its name, length and time, the refresh that prepared it, where its rows are, and its sums.
FILE_LIST = "src_file string, length long, modified timestamp, prepared_in int, rows string, refresh int, " + ", ".join(f"{c} long" for c in _STATS)


def _latest_list(spark: SparkSession, table: str) -> tuple[DataFrame, int]:
    """The files that the table stands for, and the number of the refresh that listed them (0 if there was none)."""
    schema = spark.createDataFrame([], FILE_LIST).schema
    lists = stored(spark, f"{table}/files", schema)
    if lists is None:
        return spark.createDataFrame([], schema), 0
    last = lists.agg(F.max("refresh")).first()[0] or 0
    return lists.where(F.col("refresh") == last), last


def refresh_prepared(spark: SparkSession, table: str, listing: DataFrame, read_files: Callable[[DataFrame], DataFrame],
                     key: Sequence[str] = ROW_KEY) -> DataFrame:
    """Bring the prepared table at ``table`` up to date with the files of ``listing`` and return it.

    ``listing`` has ``src_file``, ``length`` and ``modified``, a row per file.  A file whose three values are known is left alone.
    A new or replaced one is read by ``read_files``, given the names as a table, and prepared; what the folder no longer
    holds disappears; a folder without any file is an error.  Rows are named by ``key`` and say in ``prepared_in`` which refresh made them.  Run one refresh at a time."""
    known, last = _latest_list(spark, table)
    known, now = freeze(known), last + 1
    same = ["src_file", "length", "modified"]
    listing = freeze(listing.select(*same))
    if listing.isEmpty():
        raise NoMatchingFiles("no delivery file in the folder")
    kept = join_small(known, listing, same, "left_semi")
    new = freeze(join_small(listing, known, same, "left_anti"))
    if new.isEmpty() and kept.count() == known.count() and last:
        return read_prepared(spark, table, key)

    rows = f"{table}/rows/{now}-{uuid.uuid4().hex[:12]}"
    labelled = labelled_flights(read_files(new.select("src_file")), key)
    stats = freeze(column_stats(labelled, IMPUTED_NUMERIC, by=["src_file"], count_only=_COUNTED))
    own = FittedPreparation(KEPT_NUMERIC, KEPT_CATEGORICAL, [], freeze(per_group_fills(stats, IMPUTED_NUMERIC, ["src_file"])),
                            freeze(frequency_dictionary(labelled, KEPT_CATEGORICAL, ["src_file"], MISSING_AIRPORT)), ("src_file",))
    own.transform(labelled, key).withColumn("prepared_in", F.lit(now)).write.parquet(rows)

    added = join_small(new, stats, ["src_file"]).withColumn("prepared_in", F.lit(now)).withColumn("rows", F.lit(rows[len(table):]))
    files = kept.drop("refresh").unionByName(added.fillna(0, _STATS)).withColumn("refresh", F.lit(now))
    columns = [f.name for f in known.schema.fields]
    files.select(columns).coalesce(1).write.mode("append").parquet(f"{table}/files")
    return read_prepared(spark, table, key)


def read_prepared(spark: SparkSession, table: str, key: Sequence[str] = ROW_KEY) -> DataFrame:
    """The prepared table as its latest refresh left it: gap-free, without columns that are sparse over all its files."""
    files, _ = _latest_list(spark, table)
    overall = rollup_stats(files, IMPUTED_NUMERIC, _COUNTED).first()
    dropped = sparse_columns(overall, IMPUTED_NUMERIC + KEPT_CATEGORICAL, SPARSE_NUMERATOR, SPARSE_DENOMINATOR)
    fills = fill_values_from_row(overall, [c for c in IMPUTED_NUMERIC if c not in dropped])
    places = [r.rows for r in files.select("rows").distinct().collect()]  # one per refresh that some file is left of
    prepared = spark.read.parquet(*[table + place for place in places])
    current = join_small(prepared, files.select("src_file", "prepared_in"), ["src_file", "prepared_in"], "left_semi")
    columns = [c for c in KEPT_NUMERIC if c not in dropped] + [f"{c}_cat" for c in KEPT_CATEGORICAL if c not in dropped]
    return current.select(*key, *columns, "prepared_in").fillna({c: v for c, v in fills.items() if v is not None})


def refresh_csv_folder(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Bring the prepared table at ``table`` up to date with the ``*.csv.bz2`` files directly in ``folder``."""
    listing = list_files(spark, folder)
    return refresh_prepared(spark, table, listing, lambda new: read_delivered_csv(
        spark, [f"{folder.rstrip('/')}/{r.src_file}" for r in new.collect()]), CSV_ROW_KEY)
