"""Removing long repeated strings from a corpus with a sparse, distributed suffix array.

A byte goes if a string of 400 bytes over it also starts anywhere else.  Every such string is filed
under its *anchor*, the 32 bytes within it whose hash is least, so equal strings meet under the same
anchor at the same distance from their start, and about one place in 185 is an anchor.  Strings of a
text that follow each other mostly share their anchor, and are handled together as one stretch.

Equal stretches are counted, not compared.  Where different stretches have an anchor in common, one
of each is fetched; what follows the anchor is put in suffix order by deep-shallow sorting, and a
string is repeated if, among the neighbours that go on alike for long enough, another one has the
same bytes before the anchor.

An anchor with more stretches than one task should hold is divided.  A string has at least 184 bytes
on one side of its anchor, so its strings are grouped by the 184 bytes before it, or after it for
those with less before.  A group that is still too large, such as the ends of a passage that very
many texts hold, is spread over all tasks: its strings are hashed one by one and counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.suffix_sort import deep_shallow_sort
from tarmac.llm.text import BYTE_VALUE, powers, mix, pieces, text_bytes
from tarmac.sources.storage import scratch_path
from tarmac.sources.tables import read_table

LENGTH, GRAM = 400, 32
#: Different stretches that one task sorts at most; those of a larger group are counted string by string.
GROUP = 2000


def stretches(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> dict[str, np.ndarray]:
    """The strings of ``length`` bytes of some texts, those with the same anchor in one row: ``text``,
    ``anchor`` (hash), ``stretch`` (hash of all their bytes and the anchor's place), ``first`` and
    ``last`` start and ``at``, where the anchor stands."""
    names, none = ("text", "anchor", "stretch", "first", "last", "at"), np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return dict.fromkeys(names, none)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUE[data] * up[:len(data)], out=sums[1:])
    hashed = lambda a, b: mix((sums[b] - sums[a]) * down[a])
    place = np.arange(len(data) - gram + 1)
    bits = np.uint64(len(data).bit_length())
    # the upper bits of each hash and then its place, so that of equal ones the first is least
    least = (mix((sums[gram:] - sums[:-gram]) * down[:len(place)]) >> bits << bits) | place.astype(np.uint64)
    width, want = 1, length - gram + 1
    while width < want:
        step = min(width, want - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.searchsorted(offsets, np.arange(len(at)), side="right") - 1
    inside = np.flatnonzero(np.arange(len(at)) + length <= offsets[text + 1])
    if not len(inside):
        return dict.fromkeys(names, none)
    new = np.ones(len(inside), dtype=bool)
    new[1:] = (at[inside[1:]] != at[inside[:-1]]) | (text[inside[1:]] != text[inside[:-1]])
    first = inside[new]
    last = inside[np.append(np.flatnonzero(new)[1:] - 1, len(inside) - 1)]
    at, text = at[first], text[first]
    whole = mix(hashed(first, last + length) ^ ((at - first) * 1000 + last - first).astype(np.uint64))
    base = offsets[text]
    return dict(zip(names, (text, hashed(at, at + gram).view(np.int64), whole.view(np.int64), first - base, last - base, at - base)))


def repeated_starts(before: list[bytes], after: list[bytes], least: np.ndarray, most: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For stretches with a common anchor, given the bytes before it and from it on: which strings
    occur twice, by stretch and distance from start to anchor.  Of stretch k, the distances
    ``least[k]`` to ``most[k]`` are strings."""
    order = deep_shallow_sort(after)
    rows = np.array([n for n, _ in order])
    shared = np.array([s for _, s in order])
    shared[0] = -1
    widest = int(most.max())
    letters = np.zeros((len(rows), widest + 1), dtype=np.uint64)
    for k, n in enumerate(rows):
        letters[k, 1:len(before[n]) + 1] = BYTE_VALUE[np.frombuffer(before[n], np.uint8)[::-1]]
    left = np.cumsum(letters * powers(widest + 1)[0][:widest + 1], axis=1, dtype=np.uint64)
    found = np.zeros((len(rows), widest + 1), dtype=bool)
    step = max(32, (1 << 16) // len(rows))  # distances taken at a time: all of them in a small group
    for low in range(0, widest + 1, step):
        distance = np.arange(low, min(low + step, widest + 1))
        alike = np.cumsum(shared[:, None] < (length - distance)[None, :], axis=0).astype(np.uint64)
        code = mix(left[:, distance] ^ mix(alike))
        real = (distance[None, :] >= least[rows][:, None]) & (distance[None, :] <= most[rows][:, None])
        code = np.where(real, code, mix(np.arange(code.size, dtype=np.uint64).reshape(code.shape) + np.uint64(1 << 50)))
        by = np.argsort(code, axis=0)
        code = np.take_along_axis(code, by, axis=0)
        same = code[1:] == code[:-1]
        twice = np.zeros(code.shape, dtype=bool)
        twice[1:] |= same
        twice[:-1] |= same
        part = np.zeros(code.shape, dtype=bool)
        np.put_along_axis(part, by, twice, axis=0)
        found[rows, low:low + len(distance)] = part
    return found


def _match(length: int):
    def match(rows: pa.Table) -> pa.Table:
        column = lambda c: rows.column(c).to_numpy()
        before, after = rows.column("before").to_pylist(), rows.column("after").to_pylist()
        reach = column("at") - column("first")
        found = repeated_starts(before, after, column("at") - column("last"), reach, length)
        edges = np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        row, low = np.nonzero(edges == 1)
        _, high = np.nonzero(edges == -1)
        # distances low to high - 1 are starts from high - 1 back to low before the anchor
        return pa.table({"anchor": column("anchor")[row], "stretch": column("stretch")[row], "far": high - 1, "near": low})

    return match


def _strings(length: int):
    """Every string of each stretch: its distance from start to anchor and a hash of its bytes."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                hashes, counts, distances = [], [], []
                for before, after in zip(part.column("before").to_pylist(), part.column("after").to_pylist()):
                    data = np.frombuffer(before + after, dtype=np.uint8)
                    up, down = powers(len(data) + 1)
                    sums = np.zeros(len(data) + 1, dtype=np.uint64)
                    np.cumsum(BYTE_VALUE[data] * up[:len(data)], out=sums[1:])
                    start = np.arange(len(data) - length + 1)
                    hashes.append(mix((sums[start + length] - sums[start]) * down[start]))
                    distances.append(len(before) - start)
                    counts.append(len(start))
                row = pa.array(np.repeat(np.arange(len(part)), counts))
                yield pa.record_batch([*(part.column(c).take(row) for c in ("place", "anchor", "stretch")),
                                       pa.array(np.concatenate(distances)), pa.array(np.concatenate(hashes).view(np.int64))],
                                      names=["place", "anchor", "stretch", "distance", "string"])

    return strings


def counted_repeats(rows: DataFrame, length: int) -> DataFrame:
    """What ``_match`` finds, by counting every string: for groups of any size."""
    strings = rows.select("place", "anchor", "stretch", "before", "after").mapInArrow(
        _strings(length), "place long, anchor long, stretch long, distance long, string long")
    same = ["place", "distance", "string"]
    twice = strings.groupBy(*same).agg(F.count("*").alias("n")).where("n > 1").select(*same)
    own = ("place", "anchor", "stretch")
    run = F.col("distance") - F.row_number().over(Window.partitionBy(*own).orderBy("distance"))
    return (strings.join(twice, same, "left_semi").withColumn("run", run).groupBy(*own, "run")
            .agg(F.max("distance").alias("far"), F.min("distance").alias("near")).select("anchor", "stretch", "far", "near"))


def without_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, group: int = GROUP) -> DataFrame:
    """What is left of every text of ``docs`` (``doc_id``, ``text``) without its repeated strings.

    Texts are UTF-8 bytes; every byte of a string of ``length`` bytes that starts at two places or
    more, in one text or several, is removed.  Returns a row per input row: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (unbroken runs removed) and ``kept``, the remaining bytes.  A null text
    is empty, and a text shorter than ``length`` stays whole.  Repeated rows remove each other."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("key"))
    long = texts.where(F.octet_length("text") >= length).select("key", "text")
    numbers = ("anchor", "stretch", "first", "last", "at")
    half = (length - gram) // 2

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            keys = batch.column(0).to_numpy()
            for i, j in pieces(offsets):
                found = stretches(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], length, gram)
                yield pa.record_batch([pa.array(keys[i:j][found["text"]]), *(pa.array(found[n]) for n in numbers)], names=["key", *numbers])

    every, repeated = scratch_path(spark, "anchors"), scratch_path(spark, "repeated-anchors")
    long.mapInArrow(anchors, "key long, " + ", ".join(f"{n} long" for n in numbers)).write.parquet(every)
    found = spark.read.parquet(every)
    # Most anchors stand alone and need no partner.  Counting combines before it shuffles, and Spark can
    # split a frequent anchor among tasks in this join.
    again = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found.join(again, "anchor", "left_semi").write.parquet(repeated)
    filed = spark.read.parquet(repeated)
    kinds = filed.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "last", "at")).alias("one"))
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor", (F.col("kinds") > group).alias("large"))
    wanted = kinds.join(mixed, "anchor").groupBy("one.key").agg(F.collect_list(F.struct("anchor", "stretch", "one.first", "one.last", "one.at", "large")).alias("own"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            own = batch.column(2)
            rows = own.flatten()
            text = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
            first, last, at = (rows.field(n).to_numpy() + offsets[text] for n in numbers[2:])
            large = rows.field("large").to_numpy(zero_copy_only=False)
            cut = lambda a, b: pa.array([data[x:y].tobytes() for x, y in zip(a, b)], pa.binary())
            # whole stretches; of divided anchors, strings with enough bytes before the anchor, then those with enough after it
            for those, low, high, side in ((~large, first, last, (at, at)),
                                           (large, first, np.minimum(last, at - half), (at - half, at)),
                                           (large, np.maximum(first, at - half + 1), last, (at + gram, at + gram + half))):
                some = np.flatnonzero(those & (low <= high))
                low, high, place, base = low[some], high[some], at[some], offsets[text[some]]
                yield pa.record_batch([*(rows.field(n).take(pa.array(some)) for n in numbers[:2]), *(pa.array(x - base) for x in (low, high, place)),
                                       cut(low, place), cut(place, high + length), cut(side[0][some], side[1][some]),
                                       pa.array(large[some])], names=[*numbers, "before", "after", "side", "large"])

    # The same columns as in the last join, so that Spark shuffles the texts once for both.
    around = scratch_path(spark, "surroundings")
    (texts.join(wanted, "key").select("doc_id", "text", "own").mapInArrow(fetch, ", ".join(f"{n} long" for n in numbers) + ", before binary, after binary, side binary, large boolean")
     .withColumn("place", F.when(F.col("large"), F.xxhash64("anchor", "side", F.col("at") - F.col("first") >= half)).otherwise(F.col("anchor"))).drop("side")
     .dropDuplicates(["anchor", "stretch", "place"]).write.parquet(around))
    fetched = spark.read.parquet(around)
    divided = fetched.where("large")
    groups = divided.groupBy("place").agg(F.count("*").alias("n")).where("n > 1")
    part = lambda which: divided.join(groups.where(which).select("place"), "place", "left_semi")
    partly = (fetched.where("not large").unionByName(part(F.col("n") <= group))
              .groupBy("place").applyInArrow(_match(length), "anchor long, stretch long, far long, near long")
              .union(counted_repeats(part(F.col("n") > group), length)))
    whole = filed.join(kinds.where("n > 1").select("anchor", "stretch"), ["anchor", "stretch"]).select("key", "first", F.col("last") + length)
    spans = (filed.join(partly, ["anchor", "stretch"]).select("key", F.col("at") - F.col("far"), F.col("at") - F.col("near") + length)
             .union(whole).toDF("key", "start", "end").distinct()
             .groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            counts, kept = [], []
            for a, b, own in zip(offsets[:-1], offsets[1:], batch.column(2)):
                step = np.zeros(b - a + 1, dtype=np.int64)
                if own.is_valid:
                    np.add.at(step, own.values.field("start").to_numpy(), 1)
                    np.subtract.at(step, own.values.field("end").to_numpy(), 1)
                gone = np.cumsum(step)[:-1] > 0
                counts.append((b - a, gone.sum(), (np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                kept.append(data[a:b][~gone].tobytes())
            yield pa.record_batch([batch.column(0), *(pa.array([int(c[k]) for c in counts], pa.int64()) for k in range(3)), pa.array(kept, pa.binary())],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated strings removed from every row of ``documents``; what is left as a digest."""
    found = without_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
