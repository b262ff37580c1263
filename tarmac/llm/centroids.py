"""Clustering of vectors around centroids, with most distances ruled out by Ptolemy's inequality.

For any pivots p and s, the distance from a vector v to a centroid c is at least
|d(v,p) d(c,s) - d(v,s) d(c,p)| / d(p,s).  The pivots stay the same, so each vector's distances to them are
computed once and stored beside it; every round then bounds all centroids from those few numbers and
computes exact distances only to the centroids that may be nearest.  All results are exact integers.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from tarmac.sources.storage import freeze
from tarmac.sources.tables import read_table

#: Pivots whose pairs give the bounds.
PIVOTS = 6

#: Components beyond this would let a squared distance of 64 components leave the range of a long.
LARGEST = 2**27

#: Relative error allowed for in bounds; the true one is about ten times 2^-53.
SLACK = 1e-14

#: Vectors compared at a time; temporary arrays take a few hundred bytes for each of them and each centroid.
PART = 1024


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows of integers."""
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


class Centroids:
    """Centroids (rows of integers) with their distances to the pivots."""

    def __init__(self, centres: np.ndarray, pivots: np.ndarray):
        self.centres, self.pivots = centres, pivots
        self.far = pivot_distances(centres, pivots)
        between = pivot_distances(pivots, pivots)
        self.pairs = [(p, s, between[p, s]) for p, s in itertools.combinations(range(len(pivots)), 2) if between[p, s] > 0]

    def bounds(self, far: np.ndarray) -> np.ndarray:
        """What the distance from each vector to each centroid is at least, given the vectors' pivot distances."""
        least = np.zeros((len(far), len(self.centres)))
        for p, s, apart in self.pairs:
            a, b = far[:, p, None] * self.far[:, s], far[:, s, None] * self.far[:, p]
            np.maximum(least, (np.abs(a - b) - SLACK * (a + b)) / apart * (1 - SLACK), out=least)
        return least

    def nearest(self, vectors: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
        clusters, distances = np.zeros(len(vectors), dtype=np.int64), np.zeros(len(vectors), dtype=np.int64)
        for i in range(0, len(vectors), PART):
            part, least = vectors[i:i + PART], self.bounds(far[i:i + PART])
            reached = np.sqrt(squared(part, self.centres[least.argmin(axis=1)])) * (1 + SLACK)
            rows, columns = np.nonzero(least <= reached[:, None])
            exact = np.full(least.shape, np.iinfo(np.int64).max)
            exact[rows, columns] = squared(part[rows], self.centres[columns])
            clusters[i:i + PART] = exact.argmin(axis=1)
            distances[i:i + PART] = exact.min(axis=1)
        return clusters, distances


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared(vectors, p) for p in pivots], axis=1).astype(np.float64))


def choose_pivots(vectors: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Up to ``n`` of the vectors: the first, then each time the one farthest from those taken."""
    chosen, gap = [0], squared(vectors, vectors[0])
    while len(chosen) < min(n, len(vectors)):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, squared(vectors, vectors[chosen[-1]]))
    return vectors[chosen]


def _rows(column: pa.Array, dtype: type) -> np.ndarray:
    """A list column, all lists of one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def whole_vectors(table: DataFrame, components: int, scale: int) -> DataFrame:
    """``vec_id`` and the vector as integers ``v``, floor(scale * x), of every row whose ``embedding`` has exactly
    ``components`` components, none null, not finite or beyond ``LARGEST`` once scaled."""
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    return (table.where((F.size("embedding") == components) & usable)
            .select("vec_id", F.transform(scaled, lambda x: x.cast("int")).alias("v")))


def _totals(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Vectors of each cluster and the sums of their components, added up within each task first."""
    k, d = centroids.centres.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, dtype=np.int64), np.zeros((k, d), dtype=np.int64)
        for batch in batches:
            v = _rows(batch.column("v"), np.int64)
            clusters, _ = centroids.nearest(v, _rows(batch.column("far"), np.float64))
            counts += np.bincount(clusters, minlength=k)
            for c in np.unique(clusters):
                sums[c] += v[clusters == c].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), pa.array(counts), pa.array(list(sums), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "sums"])

    parts = vectors.select("v", "far").mapInArrow(add, "cluster long, n long, sums array<long>")
    return parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(d)]).alias("sums"))


def cluster_vectors(table: DataFrame, k: int = 40, rounds: int = 5, components: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Cluster ``table`` (``vec_id``, ``embedding``) around ``k`` centroids, moved ``rounds`` times.

    Vectors are made whole numbers by ``whole_vectors``, which says what is left out.  The first centroids are
    the vectors with the least SHA-256 of ``seed:vec_id`` (all vectors if there are fewer than ``k``; a null id
    counts as empty, and vectors sharing an id go by their components).  A round moves each centroid to the floor
    of its vectors' mean; one without vectors stays.  Equally near centroids: the smaller number wins.

    Returns per vector ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances
    summed over its cluster and over all) and ``centroid_sha256``, a hash of the centroid's components."""
    whole = whole_vectors(table, components, scale)
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = [row.v for row in whole.orderBy(name, "v").limit(k).select("v").collect()]
    id_field = whole.schema["vec_id"]
    if not first:
        return table.sparkSession.createDataFrame([], StructType([id_field])).selectExpr(
            "vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256")
    centres = np.array(first, dtype=np.int64)
    pivots = choose_pivots(centres)

    def measure(batches):
        for batch in batches:
            far = pivot_distances(_rows(batch.column("v"), np.int64), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(far), pa.list_(pa.float64()))], names=["vec_id", "v", "far"])

    vectors = freeze(whole.mapInArrow(measure, StructType([
        id_field, StructField("v", ArrayType(IntegerType())), StructField("far", ArrayType(DoubleType()))])))
    for _ in range(rounds):
        for row in _totals(vectors, Centroids(centres, pivots)).where("n > 0").collect():
            centres[row.cluster] = [total // row.n for total in row.sums]
    centroids = Centroids(centres, pivots)

    def assign(batches):
        for batch in batches:
            clusters, distances = centroids.nearest(_rows(batch.column("v"), np.int64), _rows(batch.column("far"), np.float64))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(clusters.astype(np.int32)), pa.array(distances)],
                                             names=["vec_id", "cluster", "distance"])

    assigned = freeze(vectors.mapInArrow(assign, StructType([
        id_field, StructField("cluster", IntegerType()), StructField("distance", LongType())])))
    sums = {row.cluster: row.s for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    # One row per centroid: small whatever the number of vectors.
    clusters = table.sparkSession.createDataFrame(
        [(c, s, sum(sums.values()), ",".join(map(str, centres[c]))) for c, s in sums.items()],
        "cluster int, cluster_inertia long, inertia long, components string")
    clusters = clusters.withColumn("centroid_sha256", F.sha2("components", 256)).drop("components")
    return (assigned.join(F.broadcast(clusters), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors of ``embeddings`` in 40 clusters."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
