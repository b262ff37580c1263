"""Frequency ranks, tiers, bins, one-hot, principal axes and embeddings."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import features
from tarmac.operators.ranking import ordered_position, tier_of_rank


def test_frequency_rank_ties_alphabetical(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "v string")
    d = features.frequency_dictionary(df, ["v"])
    assert {r.value: r.rank for r in d.collect()} == {"a": 0, "b": 1, "c": 2}


def test_frequency_rank_counts_missing_as_fill(spark):
    df = spark.createDataFrame([(None,), (None,), ("x",)], "v string")
    d = features.frequency_dictionary(df, ["v"], fill="0")
    assert {r.value: (r.n_rows, r.rank) for r in d.collect()} == {"0": (2, 0), "x": (1, 1)}


def test_ordered_position_matches_a_sort(spark):
    # Many partitions and two groups, so positions must carry across partitions.
    df = spark.range(0, 3000).select((F.col("id") % 2).alias("g"), ((F.col("id") * 7) % 1000).alias("k"),
                                     F.col("id")).repartition(13)
    got = ordered_position(df, ["g"], [F.desc("k"), F.asc("id")], "pos").collect()
    rows = [(r.g, r.k, r.id, r.pos) for r in got]
    for g in (0, 1):
        part = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))
        assert [r[3] for r in part] == list(range(len(part)))


def test_tier_of_rank_and_unseen_values(spark):
    splits = [float("-inf"), 10.0, 20.0, float("inf")]
    df = spark.createDataFrame([(0,), (9,), (10,), (19,), (20,), (None,)], "r int")
    got = [r[0] for r in df.select(tier_of_rank(F.col("r"), splits)).collect()]
    assert got == [0.0, 0.0, 1.0, 1.0, 2.0, 2.0]


def test_apply_dictionary_puts_unseen_in_last_tier(spark):
    fit = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "v string")
    d = features.frequency_dictionary(fit, ["v"])
    new = spark.createDataFrame([("a",), ("zz",)], "v string")
    out = features.apply_dictionary(new, d, "v", "v_cat", splits=[float("-inf"), 1.0, 2.0, float("inf")])
    assert {tuple(r) for r in out.collect()} == {(0.0,), (2.0,)}
    assert out.schema["v_cat"].metadata["ml_attr"]["type"] == "nominal"


def test_bucketize(spark):
    df = spark.createDataFrame([(9,), (10,), (19,), (20,), (None,)], "t int")
    out = features.bucketize(df, "t", [float("-inf"), 10.0, 20.0, float("inf")], "b").collect()
    assert [r.b for r in out] == [0.0, 1.0, 1.0, 2.0, None]


def test_one_hot_last_category_is_all_zeros(spark):
    df = spark.createDataFrame([("a", 1.5), ("b", 2.5), ("c", 3.5), ("a", 4.5), ("b", 5.5), ("a", 6.0)],
                               "v string, d double")
    out = features.one_hot_encode(df, ["v"]).collect()
    assert set(out[0].asDict()) == {"d", "v_OneHotEncoder"}
    enc = {r.d: tuple(r.v_OneHotEncoder.toArray()) for r in out}
    assert enc[1.5] == (1.0, 0.0) and enc[2.5] == (0.0, 1.0) and enc[3.5] == (0.0, 0.0)


def test_principal_axes_match_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 3)) @ np.array([[3.0, 1.0, 0.0], [0.0, 1.0, 0.5], [0.0, 0.0, 0.2]])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double")
    axes = np.array(features.principal_axes(df, ["a", "b", "c"], k=2))
    vals, vecs = np.linalg.eigh(np.cov(x.T))
    ref = vecs[:, np.argsort(vals)[::-1][:2]].T
    for axis, r in zip(axes, ref):
        r = r if r[np.argmax(np.abs(r))] > 0 else -r
        assert np.allclose(axis, r, atol=1e-6)
    assert np.allclose(axes @ axes.T, np.eye(2), atol=1e-9)


def test_embeddings_cover_every_value(spark):
    df = spark.createDataFrame([("A", "B"), ("A", "C"), ("B", "A"), ("C", None)], "o string, d string")
    emb = features.category_embeddings(df, ["o", "d"], size=5, seed=7).collect()
    got = {(r.column_name, r.value) for r in emb}
    assert got == {("o", "A"), ("o", "B"), ("o", "C"), ("d", "A"), ("d", "B"), ("d", "C")}
    assert all(len(r.embedding) == 5 for r in emb)


def test_row_ids_unique(spark):
    df = features.row_ids(spark.range(0, 2000).repartition(7))
    assert df.select("row_id").distinct().count() == 2000


def test_feature_array_rejects_null(spark):
    df = spark.createDataFrame([(1, None)], "a int, b int")
    with pytest.raises(Exception):
        df.select(features.feature_array(["a", "b"])).collect()
