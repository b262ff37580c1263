import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm.centroids import Centroids, choose_pivots, cluster_vectors, pivot_distances, squared


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force(vectors, k, rounds):
    ids = sorted(vectors, key=lambda i: sha(f"2:{i}"))
    v = np.array([np.floor(256 * np.float32(vectors[i]).astype(float)) for i in ids]).astype(np.int64)
    centres = v[:k].copy()
    for last in range(rounds + 1):
        apart = squared(v[:, None], centres)
        to = apart.argmin(axis=1)
        if last < rounds:
            for c in set(to):
                centres[c] = v[to == c].sum(axis=0) // (to == c).sum()
    near = apart.min(axis=1)
    return {i: (c, near[j], near[to == c].sum(), near.sum(), sha(",".join(map(str, centres[c])))) for j, (i, c) in enumerate(zip(ids, to))}


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in vectors]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("own column"))


@pytest.mark.parametrize("k", [1, 7, 40])
def test_equals_brute_force(spark, k):
    """Groups of vectors, many of them equal, with ties between centroids."""
    random = np.random.default_rng(5)
    middles = random.normal(0, 0.3, (9, 64))
    vectors = {i: middles[i % 9] + random.normal(0, 0.05, 64) if i % 4 else middles[0] for i in range(900)}
    found = {r.vec_id: tuple(r)[1:] for r in cluster_vectors(table(spark, vectors.items()).repartition(4), k=k).collect()}
    assert found == brute_force(vectors, k, 5)


def test_what_is_left_out(spark):
    one = [0.5] * 64
    odd = [None, [], [0.5] * 63, [0.5] * 65, [None, *one[1:]], [float("nan"), *one[1:]], [float("-inf"), *one[1:]], [1e30, *one[1:]]]
    rows = cluster_vectors(table(spark, [*enumerate(odd), (8, one), (None, one), (8, one)])).collect()
    assert sorted((str(r.vec_id), r.distance, r.inertia) for r in rows) == [("8", 0, 0), ("8", 0, 0), ("None", 0, 0)]
    assert {r.cluster for r in rows} == {0}, "the first of equal centroids"
    assert cluster_vectors(table(spark, enumerate(odd))).collect() == []


def test_bounds_hold_and_help():
    random = np.random.default_rng(8)
    middles = random.integers(-100, 100, (40, 64))
    v = middles[random.integers(0, 40, 3000)] + random.integers(-20, 20, (3000, 64))
    pivots = choose_pivots(middles)
    centroids = Centroids(middles, pivots)
    least, true = centroids.bounds(pivot_distances(v, pivots)), np.sqrt(squared(v[:, None], middles))
    assert (least <= true).all()
    assert (least > true.min(axis=1)[:, None]).mean() > 0.3, "many centroids need no exact distance"
    assert len(Centroids(middles, np.repeat(middles[:1], 3, axis=0)).pairs) == 0, "equal pivots bound nothing"
