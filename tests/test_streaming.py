"""Streaming jobs: the final table equals the batch result, also after a stop and restart."""

import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators import current_table
from tarmac.streaming import ingest as streams


def _land(df, landing, start):
    """Write each file's rows as its own landed file with increasing modification times."""
    names = [r.src_file for r in df.select("src_file").distinct().orderBy("src_file").collect()]
    for i, name in enumerate(names[start[0]:start[1]], start=start[0]):
        path = f"{landing}/{i:04d}"
        df.where(F.col("src_file") == name).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_600_000_000 + i, 1_600_000_000 + i))
    return len(names)


def _rows(spark):
    rows = []
    # Made-up delivery rows: three files, the third revising one flight of the first.
    for f, loaded, revs in (("a_2019_01.csv.bz2", "2019-02-01", 0), ("b_2019_02.csv.bz2", "2019-03-01", 0),
                            ("c_2019_01_r2.csv.bz2", "2019-04-01", 1)):
        for i in range(3):
            rows.append((f, i + 2, loaded, 2019, 1 if f[0] != "b" else 2, 10 + i, "NA" if i == 2 else str(5 * i + revs)))
    return spark.createDataFrame(rows, "src_file string, line_no long, loaded string, Year int, Month int, "
                                       "DayofMonth int, ArrDelay string").withColumn(
        "loaded_at", F.to_timestamp("loaded")).drop("loaded")


def test_upsert_stream_resumes_without_repeats(spark, scratch):
    df = _rows(spark)
    landing = f"{scratch}/landing"
    _land(df, landing, (0, 2))
    table, staging, ckpt = f"{scratch}/current", f"{scratch}/staging", f"{scratch}/ckpt"

    def run():
        return streams.merge_stream(spark, landing, df.schema, table, staging, ckpt,
                                    key=["Year", "Month", "DayofMonth"])

    first = run()
    assert first.count() == 6
    _land(df, landing, (2, 3))
    final = run()
    got = {(r.Month, r.DayofMonth): (r.src_file, r.ArrDelay) for r in final.collect()}
    assert got[(1, 10)] == ("c_2019_01_r2.csv.bz2", "1")
    assert got[(2, 10)] == ("b_2019_02.csv.bz2", "0")
    assert final.count() == 6
    assert run().count() == 6


def test_stopped_merge_loses_nothing(spark, scratch, monkeypatch):
    df = _rows(spark)
    old, revised = df.where("src_file < 'c'"), df.where("src_file > 'c' and line_no = 2")
    place = (f"{scratch}/table", f"{scratch}/staging", ["Year", "Month", "DayofMonth"], streams.PRECEDENCE, ["Year", "Month"])
    current_table.merge_into_table(old, *place)
    whole = current_table.replace_partitions

    def stop_early(rows, table, partitions):
        whole(rows.limit(1), table, partitions)
        raise RuntimeError("stopped")

    monkeypatch.setattr(current_table, "replace_partitions", stop_early)
    with pytest.raises(RuntimeError, match="stopped"):
        current_table.merge_into_table(revised, *place)
    assert spark.read.parquet(place[0]).count() == 4
    monkeypatch.setattr(current_table, "replace_partitions", whole)
    for _ in range(2):
        got = current_table.merge_into_table(revised, *place).collect()
        assert len(got) == 6 and sum(r.src_file.startswith("c") for r in got) == 1


def test_merging_the_same_files_again_writes_nothing(spark, scratch):
    place = (f"{scratch}/table", f"{scratch}/staging", ["Year", "Month", "DayofMonth"], streams.PRECEDENCE, ["Year", "Month"])
    files = [sorted(current_table.merge_into_table(_rows(spark), *place).inputFiles()) for _ in range(2)]
    assert files[0] == files[1]


def test_labelled_stream_equals_batch(spark, scratch):
    from tarmac.plans.prepare import labelled_flights
    df = _rows(spark)
    for c in ["DayOfWeek", "DepTime", "CRSArrTime", "FlightNum", "CRSElapsedTime", "DepDelay", "Distance",
              "TaxiOut", "Origin", "Dest"]:
        df = df.withColumn(c, F.lit("NA" if c in ("Origin",) else "1"))
    landing = f"{scratch}/landing"
    _land(df, landing, (0, 1))
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    streams.stream_labelled_rows(spark, landing, df.schema, sink, ckpt)
    _land(df, landing, (1, 3))
    out = streams.stream_labelled_rows(spark, landing, df.schema, sink, ckpt)
    want = labelled_flights(df)
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in want.collect())


@pytest.mark.parametrize("files, batches", [(1, 2), (1000, 1)])
def test_monthly_delay_drops_late_days_and_impossible_dates(spark, scratch, monkeypatch, files, batches):
    monkeypatch.setattr(streams, "FILES_PER_BATCH", files)
    # Made-up flights: the second file has one from long before the first file's, and one on 31 February.
    rows = [("a", 2019, 3, 10, "5"), ("a", 2019, 3, 11, "NA"), ("b", 2019, 4, 1, "7"), ("b", 2018, 12, 1, "9"), ("b", 2019, 2, 31, "1")]
    df = spark.createDataFrame(rows, "src_file string, Year int, Month int, DayofMonth int, ArrDelay string").withColumn("DayOfWeek", F.lit(1))
    _land(df, f"{scratch}/landing", (0, 2))
    table, dropped = streams.stream_monthly_delay(spark, f"{scratch}/landing", df.schema, f"{scratch}/state", f"{scratch}/ckpt")
    assert sorted(map(tuple, table.collect())) == [(2019, 3, 2, 1, 5.0), (2019, 4, 1, 1, 7.0)]
    assert dropped == 1
    assert len([name for name in os.listdir(f"{scratch}/state/days") if name.startswith("batch_id=")]) == batches
