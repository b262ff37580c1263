"""Jobs without reference SQL, checked by invariants or brute force on the smallest tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.plans import encodings, modeling, profiling
from tarmac.plans.layout import FEATURES, FLIGHT_COLUMNS
from tarmac.sources.tables import read_table


def test_table_overview(spark, small):
    raw = read_table(spark, small, "ontime_records")
    rows = profiling.table_overview(spark, small).orderBy("position").collect()
    assert [r.column_name for r in rows] == raw.columns
    assert {r.n_rows for r in rows} == {raw.count()} and {r.n_columns for r in rows} == {32}
    assert {r.type_name for r in rows} <= {"string", "int", "bigint", "timestamp"}


def test_approx_distinct_within_ten_percent(spark, odd):
    approx = {r.column_name: r.approx_distinct for r in profiling.approx_distinct_counts(spark, odd).collect()}
    raw = read_table(spark, odd, "ontime_records")
    exact = raw.agg(*[F.count_distinct(F.col(c).cast("string")).alias(c) for c in FLIGHT_COLUMNS]).collect()[0]
    for c in FLIGHT_COLUMNS:
        assert abs(approx[c] - exact[c]) <= 0.1 * exact[c], c


def test_delay_quantiles_rank_error(spark, odd):
    from tarmac.functions.numbers import number_rule
    raw = read_table(spark, odd, "ontime_records")
    values = sorted(r[0] for r in raw.select(number_rule(F.col("ArrDelay")).alias("v")).dropna().collect())
    n = len(values)
    for r in profiling.approx_delay_quantiles(spark, odd).collect():
        target = math.ceil(r.probability * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.001 * n + 1e-9


def test_pca_projection_uses_orthonormal_axes(spark, small):
    out = encodings.pca_projection(spark, small)
    from tarmac.plans.prepare import prepare
    prepared, _ = prepare(read_table(spark, small, "ontime_records"))
    x = np.array([[float(r[c]) for c in FEATURES] for r in prepared.orderBy("src_file", "line_no").collect()])
    vals, vecs = np.linalg.eigh(np.cov(x.T))
    axes = vecs[:, np.argsort(vals)[::-1][:2]].T
    axes = np.array([a if a[np.argmax(np.abs(a))] > 0 else -a for a in axes])
    got = np.array([(r.pc1, r.pc2) for r in out.orderBy("src_file", "line_no").collect()])
    assert np.allclose(got, x @ axes.T, rtol=1e-6, atol=1e-6)


def test_row_id_unique(spark, odd):
    ids = encodings.row_id(spark, odd)
    assert ids.select("row_id").distinct().count() == ids.count() == read_table(spark, odd, "ontime_records").count()


def test_folds_cover_training_rows_once(spark, small):
    folds = modeling.cross_validation_folds(spark, small)
    train = modeling.train_test_split(spark, small).where(F.col("side") == "train")
    assert folds.count() == train.count() == folds.select("src_file", "line_no").distinct().count()
    assert {r.fold for r in folds.select("fold").distinct().collect()} == {0, 1, 2, 3, 4}


def test_forest_predictions_within_training_labels(spark, small):
    preds = modeling.fit_forest(spark, small)
    sides = modeling.make_training_sets(spark, small)
    lo, hi = sides.where(F.col("side") == "train").agg(F.min("label"), F.max("label")).collect()[0]
    p = preds.agg(F.min("prediction"), F.max("prediction")).collect()[0]
    assert lo - 1e-9 <= p[0] and p[1] <= hi + 1e-9


def test_embedding_rows(spark, small):
    emb = encodings.category_embedding(spark, small).collect()
    assert emb and all(len(r.embedding) == 5 for r in emb)
    assert {r.column_name for r in emb} == {"Origin", "Dest"}


def test_select_by_type(spark, small):
    from tarmac.plans.preparation import select_by_type
    sel = {r.column_name: r for r in select_by_type(spark, small).collect()}
    assert sel["line_no"].is_integer and not sel["line_no"].is_string
    assert sel["Origin"].is_string and sel["Year"].is_integer and not sel["loaded_at"].is_integer


def test_carrier_delay_profile(spark, odd):
    from tarmac.functions.numbers import number_rule
    out = {(r.UniqueCarrier, r.Year, r.Month): r for r in profiling.carrier_delay_profile(spark, odd).collect()}
    raw = read_table(spark, odd, "ontime_records")
    rows = raw.select("UniqueCarrier", "Year", "Month", number_rule(F.col("ArrDelay")).alias("d")).dropna(
        subset=["d"]).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.UniqueCarrier, r.Year, r.Month), []).append(r.d)
    assert set(out) == set(groups)
    for key, values in groups.items():
        got = out[key]
        values.sort()
        n = len(values)
        assert got.flights == n
        assert got.mean_arr_delay == pytest.approx(sum(values) / n)
        assert got.delayed_share == pytest.approx(sum(v >= 15 for v in values) / n)
        ranks = [i + 1 for i, v in enumerate(values) if v == got.median_arr_delay]
        assert ranks and min(abs(k - math.ceil(0.5 * n)) for k in ranks) <= max(1, 0.001 * n) + 1
