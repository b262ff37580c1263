"""Finding benchmark passages in training texts with a positional inverted index.

The training texts are indexed in segments, one row each, written to shared storage: the sorted
words of the segment, and for every word the positions where it stands.  A benchmark is cut into
windows of ten words; in each segment a window starts from the shortest of its words' lists, and
the lists of its other words, moved by their place in the window, are intersected with what is left,
rarest first.  Most windows end at once on a word that the segment does not have.

Words are 64-bit hashes of which a list key keeps the upper bits beside the position.  A false hit
needs such a clash at the one right place among nine equal words.

The benchmark passes through the driver in blocks of bounded size, each searched in every segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.text import LOWER, WORD_LETTER, own_names, pieces, text_bytes, word_hashes, word_spans
from tarmac.sources.storage import scratch_path
from tarmac.sources.tables import read_table

WINDOW = 10
#: Bytes of text in a segment of the index.
SEGMENT = 8 << 20
#: Bytes of benchmark text that are searched for at a time.
BLOCK = 2 << 20
#: Places of words that are followed up at a time in a segment.
PLACES = 1 << 20
#: How far from its rarest word the other words of a window may stand for a proximity match.
REACH = 15

SEGMENTS = "segment long, doc_ids binary, first binary, id_nulls binary, terms binary, counts binary, positions binary"


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words (letters of any script and digits, A-Z as a-z), and where each text's begin."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, WORD_LETTER)
    return word_hashes(data, starts, ends), first


def build_index(docs: DataFrame, path: str, segment: int = SEGMENT) -> DataFrame:
    """Write the positional index of ``docs`` (``doc_id``, ``text``) to ``path`` and return it."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = own_names()
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            nulls = np.asarray(batch.column(0).is_null())
            ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
            for i, j in pieces(offsets, segment):
                words, first = hashed_words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                bits = np.uint64(max(1, len(words)).bit_length())
                keys = np.sort((words >> bits << bits) | np.arange(len(words), dtype=np.uint64))
                terms, counts = np.unique(keys >> bits, return_counts=True)
                positions = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.uint32)
                arrays = (ids[i:j], first, nulls[i:j], terms, counts.astype(np.uint32), positions)
                yield pa.record_batch([pa.array([next(names)], pa.int64()), *(pa.array([x.tobytes()], pa.binary()) for x in arrays)],
                                      names=["segment", "doc_ids", "first", "id_nulls", "terms", "counts", "positions"])

    (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, SEGMENTS)
     .write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.parquet(path)


class Segment(NamedTuple):
    """One segment's lists: ``keys`` holds (term number, position) pairs in order."""

    first: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    positions: np.ndarray
    keys: np.ndarray
    bits: int

    @classmethod
    def read(cls, row: dict) -> Segment:
        first, terms = np.frombuffer(row["first"], np.int64), np.frombuffer(row["terms"], np.uint64)
        counts, positions = np.frombuffer(row["counts"], np.uint32).astype(np.int64), np.frombuffer(row["positions"], np.uint32).astype(np.int64)
        keys = (np.repeat(np.arange(len(terms), dtype=np.int64), counts) << 32) | positions
        return cls(first, terms, counts, np.cumsum(counts) - counts, positions, keys, max(1, int(first[-1])).bit_length())

    def find(self, windows: np.ndarray, reach: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Windows (rows of word hashes) and the positions where they occur: as a phrase, the first
        word's; with ``reach``, that of a rarest word which all others stand no further away from.

        They come in parts, each from about ``PLACES`` places of the windows' rarest words."""
        if not len(self.terms) or not len(windows):
            return
        wanted = windows >> np.uint64(self.bits)
        term = np.minimum(np.searchsorted(self.terms, wanted), len(self.terms) - 1)
        present = np.flatnonzero((self.terms[term] == wanted).all(axis=1))
        term = term[present]
        order = np.argsort(self.counts[term], axis=1, kind="stable")
        rarest = np.take_along_axis(term, order[:, :1], axis=1)[:, 0]
        for i, j in pieces(np.concatenate([[0], np.cumsum(self.counts[rarest])]), PLACES):
            row, at = self._follow(term[i:j], order[i:j], rarest[i:j], reach)
            yield present[i:j][row], at

    def _follow(self, term: np.ndarray, order: np.ndarray, rarest: np.ndarray, reach: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Which of some windows (rows of term numbers) occur, and where, starting from every place of their rarest words."""
        many = self.counts[rarest]
        row = np.repeat(np.arange(len(term)), many)
        at = self.positions[np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(self.starts[rarest], many)]
        text = np.searchsorted(self.first, at, side="right") - 1
        least, last = self.first[text], self.first[text + 1] - 1
        if reach is None:
            at = at - order[row, 0]
            inside = (at >= least) & (at + term.shape[1] - 1 <= last)
            row, at, least, last = row[inside], at[inside], least[inside], last[inside]
        for k in range(1, term.shape[1]):
            place = order[row, k]
            low, high = (at + place, at + place) if reach is None else (np.maximum(least, at - reach), np.minimum(last, at + reach))
            own = term[row, place] << 32
            found = np.searchsorted(self.keys, own | low)
            there = (found < len(self.keys)) & (self.keys[np.minimum(found, len(self.keys) - 1)] <= (own | high))
            row, at, least, last = row[there], at[there], least[there], last[there]
        return row, at


def _runs(flags: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def _distinct_windows(items: list[tuple[int, np.ndarray]], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different runs of ``n`` words of some items, the numbers of the items that have each, and where each run's numbers end."""
    windows, at = np.unique(np.concatenate([np.lib.stride_tricks.sliding_window_view(w, n) for _, w in items]), axis=0, return_inverse=True)
    owners = np.unique(np.stack([at.ravel(), np.concatenate([np.full(len(w) - n + 1, k) for k, w in items])]), axis=1)
    return windows, owners[1], np.cumsum(np.bincount(owners[0], minlength=len(windows)))


def search(index: DataFrame, items: list[tuple[str, np.ndarray]], window: int, reach: int) -> DataFrame:
    """Hits of benchmark items (name, word hashes) in every text of the index that has any:
    ``segment``, ``place`` of the text in it, ``items`` found as phrases, ``near`` found by proximity,
    and the ``runs`` of words inside a phrase."""
    by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
    for k, (_, words) in enumerate(items):
        if len(words):
            by_length.setdefault(min(window, len(words)), []).append((k, words))
    names = np.array([name for name, _ in items], dtype=object)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shaped = [(n, *_distinct_windows(own, n)) for n, own in by_length.items()]
        for batch in batches:
            for row in batch.to_pylist():
                lists = Segment.read(row)
                hit = np.zeros(int(lists.first[-1]), dtype=bool)
                pairs = {kind: [np.zeros(0, dtype=np.int64)] for kind in ("items", "near")}
                for n, windows, item, ends in shaped:
                    for kind, within in (("items", None), ("near", reach)):
                        for which, at in lists.find(windows, within):
                            text = np.searchsorted(lists.first, at, side="right") - 1
                            text, which = np.divmod(np.unique(text * len(windows) + which), len(windows))
                            many = np.diff(ends, prepend=0)[which]
                            own = item[np.arange(int(many.sum())) + np.repeat(ends[which] - np.cumsum(many), many)]
                            pairs[kind].append(np.unique(np.repeat(text, many) * len(names) + own))
                            if within is None:
                                for k in range(n):
                                    hit[at + k] = True
                found = {kind: np.unique(np.concatenate(own)) for kind, own in pairs.items()}
                texts = np.unique(np.concatenate([x // len(names) for x in found.values()]))
                if len(texts):
                    of = lambda kind, t: names[found[kind][slice(*np.searchsorted(found[kind], (t * len(names), (t + 1) * len(names))))] % len(names)].tolist()
                    yield pa.RecordBatch.from_pylist(
                        [{"segment": row["segment"], "place": int(t), "items": of("items", t), "near": of("near", t),
                          "runs": _runs(hit[lists.first[t]:lists.first[t + 1]])} for t in texts],
                        schema=pa.schema([("segment", pa.int64()), ("place", pa.int32()), ("items", pa.list_(pa.string())), ("near", pa.list_(pa.string())),
                                          ("runs", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))

    return index.select("segment", "first", "terms", "counts", "positions").mapInArrow(
        look, "segment long, place int, items array<string>, near array<string>, runs array<struct<start:bigint,end:bigint>>")


def item_blocks(items: DataFrame, size: int) -> Iterator[list[tuple[str, np.ndarray]]]:
    """The distinct benchmark items as (name, word hashes), about ``size`` bytes of text at a time."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // size)
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow().combine_chunks()
        text = own.column("text").combine_chunks()
        words, first = hashed_words(*text_bytes(text))
        yield [(name, words[a:b]) for name, a, b in zip(own.column("item_id").to_pylist(), first[:-1], first[1:])]


def _words_hit(runs: Column) -> Column:
    """Words covered by possibly overlapping (start, end) runs."""
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("to"))
    return F.aggregate(F.array_sort(runs), start, lambda seen, run: F.struct(
        (seen["hit"] + F.greatest(F.lit(0), run["end"] - F.greatest(run["start"], seen["to"]))).alias("hit"),
        F.greatest(run["end"], seen["to"]).alias("to")), lambda seen: seen["hit"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, reach: int = REACH,
                   segment: int = SEGMENT, block: int = BLOCK) -> DataFrame:
    """How much of every text of ``docs`` (``doc_id``, ``text``) stands in ``benchmark`` (``item_id``, ``text``).

    Returns a row per input row: ``doc_id``; ``n_words``; ``n_hit``, words inside a run of ``window``
    words that an item also has (an item shorter than that counts as a whole); ``items``, the sorted
    names of those items; ``contaminated``, whether there is any such word; ``n_near``, the items
    with all words of a window within ``reach`` words of its rarest one, in any order.

    Null, empty and wordless texts have no words and no hits, and such items are never found.
    Repeated rows are judged alike, each on its own.  An item without an id is found but not named.
    """
    spark = docs.sparkSession
    index = build_index(docs, scratch_path(spark, "positional-index"), segment)

    def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, first = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["first"], np.int64)
                yield pa.record_batch([pa.array([row["segment"]] * len(ids), pa.int64()), pa.array(np.arange(len(ids), dtype=np.int32)),
                                       pa.array(ids, mask=np.frombuffer(row["id_nulls"], bool)), pa.array(np.diff(first))],
                                      names=["segment", "place", "doc_id", "n_words"])

    texts = index.select("segment", "doc_ids", "id_nulls", "first").mapInArrow(
        texts_of, "segment long, place int, doc_id long, n_words long")
    path = scratch_path(spark, "benchmark-hits")
    search(index.limit(0), [], window, reach).write.parquet(path)
    for items in item_blocks(benchmark, block):
        # Written before the next block is read, so the driver never holds more than one.
        search(index, items, window, reach).write.mode("append").parquet(path)
    found = spark.read.parquet(path)
    merged = found.groupBy("segment", "place").agg(
        *(F.flatten(F.collect_list(c)).alias(c) for c in ("items", "near", "runs")))
    n_hit = F.coalesce(_words_hit(F.col("runs")), F.lit(0))
    named = lambda c: F.coalesce(F.array_sort(F.array_distinct(F.filter(c, lambda x: x.isNotNull()))), F.array().cast("array<string>"))
    return texts.join(merged, ["segment", "place"], "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), named("items").alias("items"), (n_hit > 0).alias("contaminated"),
        F.size(named("near")).cast("long").alias("n_near"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark contamination of every row of ``documents``; item names as a count and a digest."""
    hits = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated", "n_near")
