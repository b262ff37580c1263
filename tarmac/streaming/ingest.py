"""Structured Streaming ingest of landing delivery files.

Every job reads a landing folder with the file source (oldest files first, many
in a micro-batch), keeps its progress in a checkpoint folder and
writes through either the exactly-once file sink or ``foreachBatch`` with
writes keyed by batch id, so a batch replayed after a restart overwrites its
own output instead of adding to it.  ``run_to_end`` drives a query until
every landed file is processed (``availableNow``), which is also how a
stopped job resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.functions.numbers import number_rule
from tarmac.operators.current_table import merge_into_table, stored
from tarmac.operators.validation import date_checks
from tarmac.plans.drop_folder import flight_lines, typed_drop_rows
from tarmac.plans.layout import FLIGHT_COLUMNS, FLIGHT_IDENTITY, LABEL
from tarmac.plans.prepare import labelled_flights
from tarmac.sources.lines import bad_lines, header_table, name_matches
from tarmac.sources.storage import freeze


#: Enough files to keep a cluster busy; what a job returns does not depend on it.
FILES_PER_BATCH = 1000


def landing_stream(spark: SparkSession, landing: str, schema: StructType,
                   files_per_batch: int | None = None) -> DataFrame:
    """Files of ``landing`` (one level of subfolders, e.g. one per delivery) as a stream,
    processed in modification-time order."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
            .option("latestFirst", False).parquet(f"{landing.rstrip('/')}/*"))


def run_to_end(writer) -> list:
    """Start a stream writer with an ``availableNow`` trigger, wait until all landed
    files are processed, and return its progress reports."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return list(query.recentProgress)


# ---------------------------------------------------------------- labelled rows

def stream_labelled_rows(spark: SparkSession, landing: str, schema: StructType, sink: str,
                         checkpoint: str) -> DataFrame:
    """Type each landed row on its own (no statistic over other rows), keep the
    labelled ones and append them to a Parquet table (exactly-once file sink)."""
    stream = labelled_flights(landing_stream(spark, landing, schema))
    run_to_end(stream.writeStream.format("parquet").option("path", sink)
               .option("checkpointLocation", checkpoint).outputMode("append"))
    return spark.read.schema(stream.schema).parquet(sink)


# ---------------------------------------------------------------- monthly delay with late rows dropped

def _dated(df: DataFrame) -> DataFrame:
    """Rows with a real flight date, as ``flight_date``."""
    real = ~date_checks("Year", "Month", "DayofMonth", "DayOfWeek")[0].broken  # no 'bad_date' violation
    date = F.make_date(F.when(real, F.col("Year")), F.when(real, F.col("Month")), F.when(real, F.col("DayofMonth")))
    return df.withColumn("flight_date", date).where(F.col("flight_date").isNotNull())


def stream_monthly_delay(spark: SparkSession, landing: str, schema: StructType, out: str,
                         checkpoint: str, allowed_lateness_days: int = 45) -> tuple[DataFrame, int]:
    """Per-month counts and mean arrival delay, dropping rows whose flight date is
    more than ``allowed_lateness_days`` before the latest flight date of earlier files.

    A file's flight day is late as a whole, so each batch is one aggregate per file and day, with late
    days marked.  It is kept under its batch id below ``out``, with the latest flight
    date up to then; a batch replayed after a restart writes the same again.  Returns
    (table, rows dropped as late since the stream first began)."""
    out = out.rstrip("/")
    delay = number_rule(F.col(LABEL))

    def write_batch(batch: DataFrame, batch_id: int):
        session = batch.sparkSession
        before = session.read.parquet(f"{out}/latest/batch_id={batch_id - 1}").first()[0] if batch_id else None
        latest = F.lit(before).cast("date")
        daily = freeze(_dated(batch).groupBy("landed", "flight_date", "Year", "Month")
                       .agg(F.count(F.lit(1)).alias("n_flights"), F.count(delay).alias("n_labelled"),
                            F.sum(delay.cast("long")).alias("sum_delay")))
        # One row per file of the batch: what the files before it reached.
        earlier = Window.orderBy("landed").rowsBetween(Window.unboundedPreceding, -1)
        reached = daily.groupBy("landed").agg(F.max("flight_date").alias("last")).select(
            "landed", F.greatest(F.max("last").over(earlier), latest).alias("reached"))
        late = F.col("flight_date") < F.date_sub("reached", allowed_lateness_days)
        (daily.join(F.broadcast(reached), "landed").withColumn("late", F.coalesce(late, F.lit(False))).drop("landed", "reached")
         .write.mode("overwrite").parquet(f"{out}/days/batch_id={batch_id}"))
        (daily.agg(F.greatest(F.max("flight_date"), latest).alias("latest"))
         .write.mode("overwrite").parquet(f"{out}/latest/batch_id={batch_id}"))

    landed = F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("landed")
    run_to_end(landing_stream(spark, landing, schema).select("*", landed).writeStream.foreachBatch(write_batch)
               .option("checkpointLocation", checkpoint))
    days = spark.read.parquet(f"{out}/days")
    dropped = days.where("late").agg(F.coalesce(F.sum("n_flights"), F.lit(0))).first()[0]
    monthly = days.where("not late").groupBy("Year", "Month").agg(
        F.sum("n_flights").cast("long").alias("n_flights"),
        F.sum("n_labelled").cast("long").alias("n_labelled"),
        F.try_divide(F.sum("sum_delay").cast("double"), F.sum("n_labelled").cast("double")).alias("mean_arr_delay"))
    return monthly, dropped


# ---------------------------------------------------------------- drop folder

def stream_drop_folder(spark: SparkSession, landing: str, schema: StructType, out: str,
                       quarantine: str, checkpoint: str) -> DataFrame:
    """Ingest each landed drop-folder file as it appears: only ``*.csv.bz2`` names
    directly in the folder, header by name, bad lines quarantined with their
    reason, typed rows written.  Each batch writes under its batch id, so a
    replay after a restart neither loses nor repeats a file."""
    def write_batch(batch: DataFrame, batch_id: int):
        lines = batch.where(name_matches(F.col("src_file")))
        header_rows = header_table(lines, FLIGHT_COLUMNS)
        bad_lines(lines, FLIGHT_COLUMNS, header_rows).write.mode("overwrite").parquet(
            f"{quarantine.rstrip('/')}/batch_id={batch_id}")
        typed_drop_rows(flight_lines(lines, keep_ragged=False, header_rows=header_rows)).write.mode(
            "overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")

    run_to_end(landing_stream(spark, landing, schema).writeStream.foreachBatch(write_batch)
               .option("checkpointLocation", checkpoint))
    return spark.read.parquet(out).drop("batch_id")


# ---------------------------------------------------------------- current flight table

PRECEDENCE = ["loaded_at", "src_file", "line_no"]


def merge_stream(spark: SparkSession, landing: str, schema: StructType, table: str, staging: str,
                 checkpoint: str, key=tuple(FLIGHT_IDENTITY), precedence=tuple(PRECEDENCE),
                 partitions=("Year", "Month")) -> DataFrame:
    """Merge each landed file into the table at ``table`` as it arrives; returns the table.

    A file that is merged again after a restart changes nothing, and a merge stopped
    half-way is finished first."""
    def write_batch(batch: DataFrame, batch_id: int):
        merge_into_table(batch, table, staging, key, precedence, partitions)

    run_to_end(landing_stream(spark, landing, schema).writeStream.foreachBatch(write_batch)
               .option("checkpointLocation", checkpoint))
    return stored(spark, table, schema)


def stream_revised_upsert(spark: SparkSession, landing: str, schema: StructType, table: str,
                          staging: str, checkpoint: str) -> DataFrame:
    """Keep the current flight table up to date as delivery files land: each file's
    rows replace earlier rows of the same flights (latest landing, then greatest
    file name, then greatest line number)."""
    return merge_stream(spark, landing, schema, table, staging, checkpoint)
