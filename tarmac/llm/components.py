"""Connected components of an edge table, as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.storage import freeze


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of every node to its least neighbour (or itself, if less): those greater
    than the node when ``larger``, otherwise those smaller and the node itself."""
    around = edges.union(edges.select("b", "a")).toDF("a", "b") if larger else edges
    least = around.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("least"))
    tied = around.join(least, around.a == least.node)
    if larger:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return (tied.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("node", "least")).where("a <> b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """Each node that has an edge, with the least node of its component.

    ``edges`` holds two long columns; direction, order and repeated edges do not matter, and an
    edge from a node to itself says nothing.  Returns ``node`` and ``component``.  Every round ties
    neighbours to the least node near them, which at least halves long chains, and ends when a
    round changes nothing; no node's neighbours are gathered in one row or task.
    """
    a, b = edges.columns
    edges = freeze(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct())
    seen = None
    while True:
        edges = freeze(_stars(_stars(edges, larger=True), larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
