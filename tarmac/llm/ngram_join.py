"""Similarity join of texts on their word n-grams, by chosen paths.

Two texts are linked when the Jaccard similarity of their sets of five-word runs is at least 0.8.

1. Every text becomes a set of hashed runs.  Texts with equal sets are one *class*, handled once.
2. A run of the join splits the classes recursively: each tree node picks tokens by a hash of its
   path, on average ``1 / similarity`` of those in a set, and passes the set on to a child per token
   picked.  Choices depend on path and token alone, so similar sets walk the same paths with a
   fixed chance however many others there are, and the walk needs no shuffle.  Runs are repeated
   until a pair at the threshold meets with the wanted recall.
3. Classes that meet in a leaf are candidates.  Leaves are tied together through their least member
   (a row per member, never a row per pair).
4. A connected group that one task can hold is compared by brute force on the full sets.  A larger
   one, such as all pages with the same licence, is split again: each split files a set under six
   tokens sampled from it, and within such a bucket only sets that agree in most of all sampled
   tokens stay tied.  What is left together is alike, and is compared in full, as blocks against
   blocks where one task cannot hold it.

Links are always decided by exact counts on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import components
from tarmac.llm.text import LOWER, NOT_SPACE, PIECE, mix, pieces, text_bytes, window_hashes, word_hashes, word_spans
from tarmac.sources.storage import freeze, scratch_path
from tarmac.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
#: Levels of a run.  Sets that share a passage of half their length rarely meet in four levels.
DEPTH = 4
RECALL = 0.998
#: Classes compared in one task at most; a larger group is split, and dealt out in blocks of this size.
BLOCK = 2000
#: Tokens sampled for a bucket when a large group is split.  Texts of which a third is alike meet in
#: one of 729 splits, those at the threshold in one of four.
DRAWS = 6
#: Rows in a task that compares sampled tokens, on average.
SPLIT_ROWS = 20_000


def runs_needed(depth: int, recall: float) -> int:
    """Runs after which a pair of sets at the threshold has met in some leaf with chance ``recall``.

    A node picks one token that both sets have, on average, where one set contains the other; more
    where they are of like size."""
    meets = 1.0
    for _ in range(depth):
        meets = 1 - math.exp(-meets)
    return math.ceil(math.log(1 - recall) / math.log(1 - meets))


def shingle_sets(column: pa.Array, n: int = WORDS) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``n`` words in lower case (A-Z); a shorter
    text with a word has one run, all its words; null and blank texts have none."""
    data, offsets = text_bytes(column)
    for i, j in pieces(offsets):
        part, at = LOWER[data[offsets[i]:offsets[j]]], offsets[i:j + 1] - offsets[i]
        starts, ends, first = word_spans(part, at, NOT_SPACE)
        words = word_hashes(part, starts, ends)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(window_hashes(words[a:b], min(n, b - a))) if b > a else words[:0]


def set_id(tokens: np.ndarray) -> int:
    """A 64-bit name of a set, equal for equal sets."""
    return int(mix(np.array([tokens.sum(dtype=np.uint64) + np.uint64(len(tokens))])).view(np.int64)[0])


def chosen_paths(tokens: np.ndarray, seeds: np.ndarray, depth: int, similarity: float) -> np.ndarray:
    """The leaves that a set reaches: one run starts from each seed."""
    limit = np.uint64(min(2**64 - 1, int(2**64 / (similarity * len(tokens)))))
    nodes = seeds
    for _ in range(depth):
        drawn = (tokens[None, :] ^ nodes[:, None]) * np.uint64(0x9E3779B97F4A7C15)
        drawn ^= drawn >> np.uint64(29)
        drawn *= np.uint64(0xBF58476D1CE4E5B9)
        node, token = np.nonzero(drawn < limit)
        nodes = mix(nodes[node] * np.uint64(3) + tokens[token])
    return nodes


def sampled_tokens(tokens: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Per seed the token that comes first in an order drawn by the seed (as its place in that order).
    Two sets agree in a sample with a chance equal to their Jaccard similarity."""
    step = max(1, PIECE // len(tokens))
    return np.concatenate([((tokens[None, :] ^ s[:, None]) * (s[:, None] | np.uint64(1))).min(axis=1)
                           for s in (seeds[i:i + step] for i in range(0, len(seeds), step))])


def signatures(docs: DataFrame, similarity: float, depth: int, recall: float) -> DataFrame:
    """``doc_id``, ``set_id`` (null without words) and ``leaves`` of every row."""
    seeds = mix(np.arange(1, runs_needed(depth, recall) + 1, dtype=np.uint64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, leaves = [], []
            for tokens in shingle_sets(batch.column(1)):
                ids.append(set_id(tokens) if len(tokens) else None)
                leaves.append(chosen_paths(tokens, seeds, depth, similarity).view(np.int64) if len(tokens) else [])
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.int64()), pa.array(leaves, pa.list_(pa.int64()))],
                                  names=["doc_id", "set_id", "leaves"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, set_id long, leaves array<long>")


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many tokens each left set shares with each right set, by products of 0/1 matrices."""
    tokens, at = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in [*left, *right]])
    on_left = row < len(left)
    both = (np.bincount(at[on_left], minlength=len(tokens)) > 0) & (np.bincount(at[~on_left], minlength=len(tokens)) > 0)
    column = np.cumsum(both) - 1
    keep = both[at]
    row, at, on_left = row[keep], column[at[keep]], on_left[keep]
    order = np.argsort(at, kind="stable")
    row, at, on_left = row[order], at[order], on_left[order]
    total = np.zeros((len(left), len(right)))  # a pair exactly at the threshold needs double precision
    for first in range(0, int(both.sum()), 2048):
        i, j = np.searchsorted(at, (first, first + 2048))
        width = min(2048, int(both.sum()) - first)
        a, b = np.zeros((len(left), width), dtype=np.float32), np.zeros((len(right), width), dtype=np.float32)
        own = on_left[i:j]
        a[row[i:j][own], at[i:j][own] - first] = 1
        b[row[i:j][~own] - len(left), at[i:j][~own] - first] = 1
        total += a @ b.T
    return total


def least_tied(ids: np.ndarray, left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The least of ``ids`` that each is tied to, directly or through others; ``linked`` says which of
    the rows ``left`` is linked to which of ``right``."""
    least = ids.copy()
    while True:
        before = least.copy()
        for a, b, m in ((left, right, linked), (right, left, linked.T)):
            for k in np.flatnonzero(m.any(axis=1)):
                least[a[k]] = min(least[a[k]], least[b[m[k]]].min())
        if (before == least).all():
            return least


def _tie(agreeing: float):
    """Ties the sets of each bucket that agree in at least ``agreeing`` of their sampled tokens."""

    def tie(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("pair").combine_chunks()
        pair, ids = rows.column("pair").to_numpy(), rows.column("set_id").to_numpy()
        own, other = (rows.column(c).to_numpy() for c in ("own", "other"))
        sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
        least = ids.copy()
        edges = np.flatnonzero(np.diff(pair)) + 1
        for i, j in zip([0, *edges], [*edges, len(ids)]):
            left, right = np.flatnonzero(own[i:j]), np.flatnonzero(other[i:j])
            if len(left) and len(right):
                among = sketch[i:j][right]
                linked = np.array([np.count_nonzero(among == x, axis=1) >= agreeing for x in sketch[i:j][left]])
                least[i:j] = least_tied(ids[i:j], left, right, linked)
        tied = least < ids
        return pa.table({"set_id": ids[tied], "least": least[tied]})

    return tie


def likely_similar(sets: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """Groups of likely similar ones among ``sets`` (``set_id``, ``tokens``): ``node`` and ``component``.

    For groups in which many sets share a passage without being similar.  A pair at the threshold is
    missed ten times less often than ``recall`` allows; a set without a likely partner is left out."""
    splits = math.ceil(math.log((1 - recall) / 10) / math.log(1 - similarity ** DRAWS))
    seeds = mix(np.arange(1, splits * DRAWS + 1, dtype=np.uint64) << np.uint64(20))
    places = mix(np.arange(1, DRAWS + 1, dtype=np.uint64)) | np.uint64(1)
    # four and a half standard deviations below what a pair at the threshold agrees in
    agreeing = len(seeds) * similarity - 4.5 * math.sqrt(len(seeds) * similarity * (1 - similarity))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = [sampled_tokens(np.frombuffer(x.as_buffer(), dtype=np.uint64), seeds) for x in batch.column(1)]
            buckets = [mix((x.reshape(-1, DRAWS) * places).sum(axis=1, dtype=np.uint64)).view(np.int64) for x in drawn]
            sketches = [(mix(x) >> np.uint64(56)).astype(np.uint8).tobytes() for x in drawn]
            yield pa.record_batch([batch.column(0), pa.array(buckets, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                                  names=["set_id", "buckets", "sketch"])

    path = scratch_path(sets.sparkSession, "splits")
    sets.select("set_id", "tokens").mapInArrow(split, "set_id long, buckets array<long>, sketch binary").write.parquet(path)
    filed = sets.sparkSession.read.parquet(path).select("set_id", "sketch", F.explode("buckets").alias("bucket"))
    shared = freeze(filed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
                    .withColumn("blocks", F.ceil(F.col("n") / F.lit(block)).cast("int")))
    rows = shared.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0
    dealt = (filed.join(shared, "bucket").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("one", F.least("block", "with")).withColumn("two", F.greatest("block", "with"))
             .select("set_id", "sketch", F.xxhash64("bucket", "one", "two").alias("pair"),
                     (F.col("block") == F.col("one")).alias("own"), (F.col("block") == F.col("two")).alias("other")))
    tied = (dealt.groupBy(F.pmod("pair", F.lit(rows // SPLIT_ROWS + 1)))
            .applyInArrow(_tie(agreeing), "set_id long, least long"))
    return components(tied)


def _compare(similarity: float):
    """Compares the classes of one block with those of another (or its own, if the blocks are the
    same): per class, how many documents it is linked to and the least class tied to it here."""

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        own, other = key[1].as_py(), key[2].as_py()
        ids = rows.column("set_id").to_numpy()
        copies = rows.column("copies").to_numpy()
        block = rows.column("block").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in rows.column("tokens").combine_chunks()]
        left = np.flatnonzero(block == own)
        right = np.flatnonzero(block == other)
        if not len(left) or not len(right):
            return pa.table({"set_id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "least": pa.array([], pa.int64())})
        shared = shared_counts([sets[i] for i in left], [sets[i] for i in right])
        sizes = np.array([len(x) for x in sets], dtype=np.float64)
        linked = shared * (1 + similarity) >= similarity * (sizes[left][:, None] + sizes[right][None, :]) - 1e-6
        if own == other:
            np.fill_diagonal(linked, False)
        links = np.zeros(len(ids), dtype=np.int64)
        links[left] += linked @ copies[right]
        if own != other:
            links[right] += linked.T @ copies[left]
        return pa.table({"set_id": ids, "links": links, "least": least_tied(ids, left, right, linked)})

    return compare


def similar_texts(docs: DataFrame, similarity: float = SIMILARITY, depth: int = DEPTH,
                  recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """Links between near-equal texts of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns a row per input row: ``doc_id``; ``set_id``, a name of its set of word runs, equal for
    copies; ``class_id``, the same for all documents tied by links, directly or through others: the
    least ``doc_id`` among them; ``n_links``, the number of other rows whose text is similar enough,
    copies included.

    A text without words is linked to nothing: null ``set_id`` and ``class_id``, no links.  Repeated
    rows count as copies of each other.  A row with a null ``doc_id`` takes part like any other.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "signatures")
    signatures(docs, similarity, depth, recall).write.parquet(path)
    signed = spark.read.parquet(path)
    classes = (signed.where("set_id is not null").groupBy("set_id")
               .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id")))

    met = signed.where("set_id is not null").select("set_id", F.explode("leaves").alias("leaf"))
    hubs = met.groupBy("leaf").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).where("hub < last")
    groups = components(met.join(hubs, "leaf").where("set_id <> hub").select("set_id", "hub").distinct())
    sizes = groups.groupBy("component").agg((F.count("*") > block).alias("large"))
    members = (groups.join(sizes, "component").join(classes, groups.node == classes.set_id)
               .select("set_id", "copies", "first_id", "component", "large"))

    def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(set_id(x), x.tobytes()) if len(x) else (None, None) for x in shingle_sets(batch.column(0))]
            yield pa.record_batch([pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.binary()), batch.column(1)],
                                  names=["set_id", "tokens", "expected"])

    wanted = members.select("first_id", F.col("set_id").alias("expected"))
    sets = (docs.select(F.col("doc_id").cast("long").alias("id"), "text")
            .join(wanted, F.col("id").eqNullSafe(F.col("first_id"))).select("text", "expected")
            .mapInArrow(tokens_of, "set_id long, tokens binary, expected long")
            .where("set_id = expected").drop("expected").dropDuplicates(["set_id"]))
    path = scratch_path(spark, "sets")
    members.drop("first_id").join(sets, "set_id").write.parquet(path)
    fetched = spark.read.parquet(path)
    large = fetched.where("large").drop("component", "large")
    alike = freeze(likely_similar(large, similarity, recall, block).toDF("set_id", "component"))
    blocks = alike.groupBy("component").agg(F.ceil(F.count("*") / F.lit(block)).cast("int").alias("blocks"))
    dealt = (fetched.where("not large").drop("large").withColumn("blocks", F.lit(1))
             .unionByName(large.join(alike.join(blocks, "component"), "set_id"))
             .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("set_id", "copies", "tokens", "component", "block",
                     F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two")))
    path = scratch_path(spark, "links")
    (dealt.groupBy("component", "one", "two").applyInArrow(_compare(similarity), "set_id long, links long, least long")
     .write.parquet(path))
    compared = spark.read.parquet(path)
    links = compared.groupBy("set_id").agg(F.sum("links").alias("links"))
    tied = components(compared.where("set_id <> least").select("set_id", "least"))
    known = (classes.join(links, "set_id", "left")
             .join(tied.withColumnRenamed("node", "set_id"), "set_id", "left")
             .select("set_id", "copies", "first_id", F.coalesce("links", F.lit(0)).alias("links"),
                     F.coalesce("component", "set_id").alias("component")))
    named = known.groupBy("component").agg(F.min("first_id").alias("class_id"))
    found = known.join(named, "component").select(
        "set_id", "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    return (signed.select("doc_id", "set_id").join(found, "set_id", "left")
            .select("doc_id", "set_id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-equal documents: class and number of links of every row of ``documents``."""
    return similar_texts(read_table(spark, folder, "documents"))
