"""A manifest of a documents table: one hash that stands for all rows, and a proof for each row.

Every row is a leaf.  The leaves of a source, in order of ``doc_id``, are hashed three by three until one
hash is left, and so are the sources' hashes.  A leaf's place is not found by sorting: each source keeps its
ids as a bitmap in words of 64, with the number of rows before each word, so a document's place is that
number and the set bits below its own.  Nodes then go to the slots of fixed-size blocks by their place, and a
block is hashed up five levels at once, which takes a shuffle for every 243-fold reduction.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.ranking import ordered_position
from tarmac.sources.storage import freeze

#: Nodes hashed together, levels climbed within a block, and the nodes that a block takes.
FAN, LEVELS = 3, 5
BLOCK = FAN**LEVELS

#: The columns that a leaf covers, in this order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

#: A row without ``doc_id`` stands before all others of its source.
NO_ID = -2**63

# How many of an id's bits choose the bit in a word, and how many each step of the directory of counts takes up.
_WORD_BITS, _STEP_BITS = 6, 20


def leaf_hash(columns=LEAF_COLUMNS) -> Column:
    """The SHA-256 of a row: per column ``-`` if null, else its UTF-8 length, a colon and its text."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _leaves(docs: DataFrame) -> DataFrame:
    """``doc_id`` and leaf of each row; ``tree`` names its source, so that null comes first and joins."""
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    return docs.select("doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), leaf_hash().alias("leaf"),
                       F.shiftright(number, _WORD_BITS).alias("word"), number.bitwiseAND(F.lit(2**_WORD_BITS - 1)).cast("int").alias("bit"))


def _with_rows_before(counts: DataFrame, bits: int) -> DataFrame:
    """``counts`` (tree, key, n) with ``before``, the sum of n over the tree's smaller keys of ``bits`` bits.

    Keys are summed by their upper bits, step by step, so no window orders more than 2^20 rows whatever the ids."""
    upper = F.shiftright("key", _STEP_BITS) if bits > _STEP_BITS else F.lit(0).cast("long")
    counts = counts.withColumn("upper", upper)
    earlier = Window.partitionBy("tree", "upper").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    near = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    if bits <= _STEP_BITS:
        return near.drop("upper")
    above = _with_rows_before(counts.groupBy("tree", F.col("upper").alias("key")).agg(F.sum("n").alias("n")), bits - _STEP_BITS)
    far = above.select("tree", F.col("key").alias("upper"), F.col("before").alias("far"))
    return near.join(far, ["tree", "upper"]).withColumn("before", F.col("before") + F.col("far")).drop("upper", "far")


def rank_index(leaves: DataFrame) -> DataFrame:
    """Per source and word of 64 ids: the ids present as ``bits``, their rows ``n``, and the source's rows ``before``."""
    words = freeze(leaves.groupBy("tree", "word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.count("*").alias("n")))
    counts = _with_rows_before(words.select("tree", F.col("word").alias("key"), "n"), 64 - _WORD_BITS)
    return freeze(words.join(counts.select("tree", F.col("key").alias("word"), "before"), ["tree", "word"]))


def _placed(leaves: DataFrame, index: DataFrame) -> DataFrame:
    """``leaves`` with ``at``, their place among the leaves of their source; null where the index lacks the id.

    Where an id repeats, bits can't count its rows: those of such a word are put in order of id and leaf."""
    rows = leaves.join(index, ["tree", "word"], "left")
    below = F.expr("if(bits & shiftleft(1L, bit) = 0, null, bit_count(bits & ~shiftleft(-1L, bit)))")
    once = F.coalesce(F.expr("n = bit_count(bits)"), F.lit(True))
    columns = ["doc_id", "tree", "leaf", "at"]
    ranked = rows.where(once).withColumn("at", F.col("before") + below).select(columns)
    if index.where("n > bit_count(bits)").isEmpty():
        return ranked
    ordered = ordered_position(rows.where(~once), ["tree", "word"], [F.asc("bit"), F.asc("leaf")], "order")
    return ranked.union(ordered.withColumn("at", F.col("before") + F.col("order")).select(columns))


def climb(nodes: list[str], whole: bool) -> list[list[str]]:
    """The nodes and every level above them: up to a single node if they are ``whole``, else ``LEVELS`` levels."""
    rows = [nodes]
    while len(rows[-1]) > 1 if whole else len(rows) <= LEVELS:
        below = rows[-1]
        rows.append([hashlib.sha256("".join(below[i:i + FAN]).encode()).hexdigest() for i in range(0, len(below), FAN)])
    return rows


def _climb_blocks(batches):
    for batch in batches:
        levels = []
        for at, slots in zip(batch.column("at").to_pylist(), batch.column("slots").to_pylist()):
            nodes = [""] * len(slots)
            for slot in slots:
                nodes[slot["slot"]] = slot["node"]
            # A first block that is full climbs as far either way, so a source's size need not be known.
            levels.append(climb(nodes, whole=at == 0))
        yield pa.RecordBatch.from_arrays(
            [batch.column("tree"), batch.column("at"), pa.array(levels, pa.list_(pa.list_(pa.string()))),
             pa.array([rows[-1][0] for rows in levels], pa.string())], names=["tree", "at", "levels", "node"])


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """Hash ``nodes`` (tree, at, node) up to one node per tree.

    Returns the blocks of each pass: ``tree``, ``at`` (the block's own place), ``levels`` and ``node``, its hash."""
    passes = []
    while True:
        slots = F.collect_list(F.struct((F.col("at") % BLOCK).cast("int").alias("slot"), "node")).alias("slots")
        blocks = nodes.groupBy("tree", F.expr(f"at div {BLOCK}").alias("at")).agg(slots)
        passes.append(freeze(blocks.mapInArrow(_climb_blocks, "tree string, at long, levels array<array<string>>, node string")))
        nodes = passes[-1].select("tree", "at", "node")
        if nodes.where("at > 0").isEmpty():
            return passes


def _siblings(slot: Column) -> Column:
    """Per level that a block climbs, what stands left and right of the node above ``slot`` when both are hashed."""
    def run(row, level):
        at = F.floor(slot / F.pow(F.lit(FAN), level)).cast("int")
        first, own = F.floor(at / FAN).cast("int") * FAN + 1, at % FAN
        return F.struct(F.array_join(F.slice(row, first, own), "").alias("left"),
                        F.array_join(F.slice(row, first + own + 1, FAN - 1 - own), "").alias("right"))

    return F.transform(F.slice("levels", 1, F.size("levels") - 1), run)


def _paths(passes: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``tops`` (tree, at, path and more) carried down to the nodes that the first of ``passes`` took in."""
    for blocks in reversed(passes):
        nodes = (blocks.drop("node").join(tops, ["tree", "at"])
                 .select("*", F.explode(F.sequence(F.lit(0), F.size(F.col("levels")[0]) - 1)).alias("slot")))
        tops = nodes.select("tree", (F.col("at") * BLOCK + F.col("slot")).alias("at"),
                            F.concat(_siblings(F.col("slot")), "path").alias("path"),
                            *[c for c in tops.columns if c not in ("tree", "at", "path")])
    return tops


@dataclass
class Manifest:
    """Where each document stands (``index``), and for each block of leaves its hashes, those on the way
    from it to the root (``path``), its source's hash (``subroot``) and the ``root``."""

    index: DataFrame
    blocks: DataFrame


def build_manifest(docs: DataFrame) -> Manifest:
    """The manifest of ``docs`` (``LEAF_COLUMNS``; others are ignored).

    Null sources come first.  Repeated rows are leaves of their own; rows that share source and
    ``doc_id`` stand in order of their leaves.  An empty table gives an empty manifest."""
    leaves = freeze(_leaves(docs))
    index = rank_index(leaves)
    passes = _grow(_placed(leaves, index).select("tree", "at", F.col("leaf").alias("node")))
    sources = ordered_position(passes[-1].select(F.col("tree").alias("of"), "node"), [], [F.asc("of")], "at")
    sources = freeze(sources.withColumn("at", F.col("at").cast("long")))
    upper = _grow(sources.select(F.lit("").alias("tree"), "at", "node"))
    no_path = F.expr("cast(array() as array<struct<left: string, right: string>>)")
    root = upper[-1].select("tree", "at", no_path.alias("path"), F.col("node").alias("root"))
    tops = _paths(upper, root).drop("tree").join(sources, "at").select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("at"), "path", F.col("node").alias("subroot"), "root")
    return Manifest(index, freeze(passes[0].drop("node").join(_paths(passes[1:], tops), ["tree", "at"])))


def check_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Hold a copy of the documents against the manifest of the original.

    Returns one row per row of ``docs``: ``doc_id``; the original's ``leaf``, ``subroot``, ``root`` and
    ``proof_sha256`` (of the hashes that lead from leaf to root); ``folded_root``, to which those hashes lead from the
    copy's own leaf; and ``verified``, whether that is the root.  A row whose source and ``doc_id`` the manifest
    lacks has nulls and is not verified."""
    placed = _placed(_leaves(docs), manifest.index).withColumn("block", F.expr(f"at div {BLOCK}"))
    found = placed.withColumnRenamed("leaf", "own").join(
        manifest.blocks.withColumnRenamed("at", "block"), ["tree", "block"], "left")
    slot = (F.col("at") % BLOCK).cast("int")
    proven = found.select("doc_id", "own", F.get(F.col("levels")[0], slot).alias("leaf"), "subroot", "root",
                          F.concat(_siblings(slot), "path").alias("path"))
    proof = F.array_join(F.transform("path", lambda run: F.concat(run.left, run.right)), "")
    folded = F.aggregate("path", F.col("own"), lambda node, run: F.sha2(F.concat(run.left, node, run.right), 256))
    return (proven.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
