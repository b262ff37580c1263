"""A stored model predicts as before it was stored."""

import pytest
from pyspark.sql import functions as F

from tarmac.plans import delay_model, modeling
from tarmac.plans.delay_model import DelayModel
from tarmac.plans.layout import ROW_KEY
from tarmac.plans.prepare import fit_preparation, labelled_flights
from tarmac.sources.tables import read_table


@pytest.fixture(scope="module")
def model(spark, small):
    sets = modeling.flight_training_sets(spark, small)
    return DelayModel(sets.fitted, modeling.tree_estimator(**modeling.DEFAULT_TREE).fit(sets.train))


@pytest.fixture(scope="module")
def stored(spark, model, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('model')}/delay"
    model.save(path)
    return path


def test_loaded_model_predicts_the_same(spark, small, model, stored):
    raw = read_table(spark, small, "ontime_records")
    both = DelayModel.load(spark, stored).predict(model.predict(raw, "before"), "after")
    assert both.columns == [*raw.columns, "before", "after"] and both.count() == raw.count()
    assert both.where(~F.col("before").eqNullSafe(F.col("after")) | F.col("after").isNull()).count() == 0


def test_predictions_depend_on_their_own_row(spark, small, stored):
    loaded = DelayModel.load(spark, stored)
    raw = read_table(spark, small, "ontime_records")
    few = raw.where("line_no < 20").withColumn("ArrDelay", F.lit("NA"))
    alone = {tuple(r)[:2]: r.prediction for r in loaded.predict(few).select(*ROW_KEY, "prediction").collect()}
    among = {tuple(r)[:2]: r.prediction for r in loaded.predict(raw).select(*ROW_KEY, "prediction").collect()}
    assert alone and all(among[k] == p for k, p in alone.items())
    unknown = loaded.predict(few.limit(3).withColumn("Origin", F.lit("never seen")))
    assert unknown.where("prediction is null").count() == 0


def test_new_flights_are_scored_without_training(spark, small, stored, monkeypatch):
    monkeypatch.setattr(delay_model, "tune_delay_model", lambda *_: pytest.fail("a stored model needs no training"))
    monkeypatch.setattr("tarmac.plans.prepare.fit_preparation", lambda *_: pytest.fail("nor any statistics"))
    scored = delay_model.score_new_flights(spark, small, model=stored)
    assert scored.columns == [*ROW_KEY, "prediction"]
    assert scored.where("prediction is null").count() == 0 < scored.count()


def test_per_file_preparations_are_refused(spark, small, model):
    per_file = fit_preparation(labelled_flights(read_table(spark, small, "ontime_records")), by=("src_file",))
    with pytest.raises(ValueError):
        DelayModel(per_file, model.tree).save("unused")


def test_segments_add_up(spark):
    from tarmac.operators.modeling import error_table

    rows = [(i % 3, float(i % 7), i * i % 11) for i in range(50)]
    table = spark.createDataFrame(rows, "part int, prediction double, label int")
    found = error_table(table, {"part": F.col("part")}, 4.0).collect()
    whole = next(r for r in found if r.column_name == "all")
    parts = [r for r in found if r.column_name == "part"]
    assert whole.value is None and sorted(r.value for r in parts) == [0, 1, 2]
    assert whole.bias == pytest.approx(sum(p - y for _, p, y in rows) / 50)
    assert whole.baseline_mae == pytest.approx(sum(abs(4 - y) for *_, y in rows) / 50)
    for name, power in (("bias", 1), ("mae", 1), ("rmse", 2), ("baseline_rmse", 2), ("mean_label", 1)):
        assert sum(r.n_test * r[name] ** power for r in parts) / 50 == pytest.approx(whole[name] ** power)
