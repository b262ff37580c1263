"""The model jobs end to end, on small grids: what they report fits together."""

import math

import pytest
from pyspark.sql import functions as F

from tarmac.plans import modeling, preparation
from tarmac.plans.layout import EXCLUDED_COLUMNS, LEAKAGE_COLUMNS
from tarmac.sources.tables import read_table

FAMILIES = ("tree", "forest", "boosted")


@pytest.fixture()
def small_grids(monkeypatch):
    """Few candidates per family, so that every job runs in seconds."""
    make = {name: family[0] for name, family in modeling.FAMILIES.items()}
    columns = {name: family[2] for name, family in modeling.FAMILIES.items()}
    forest = [{"numTrees": n, "subsamplingRate": 0.8} for n in (1, 3)]
    grids = {"tree": [g for g in modeling.TREE_GRID if g["maxBins"] == 32 and g["minInstancesPerNode"] == 5], "forest": forest}
    for name, grid in grids.items():
        monkeypatch.setitem(modeling.FAMILIES, name, (make[name], grid, columns[name]))
    monkeypatch.setattr(modeling, "BOOSTED_ROUNDS", [2, 4])
    monkeypatch.setattr(modeling, "BOOSTED_STEPS", [0.3])


def check_metrics(rows):
    values = {r.metric: r.value for r in rows}
    assert set(values) == {"r2", "mse", "rmse", "mae"}
    assert values["rmse"] == pytest.approx(math.sqrt(values["mse"])) and 0 < values["mae"] <= values["rmse"] and values["r2"] < 1


def test_reports_of_all_families(spark, small, small_grids):
    check_metrics(modeling.forest_report(spark, small).collect())
    check_metrics(modeling.boosted_report(spark, small).collect())
    compared = modeling.compare_model_families(spark, small).collect()
    assert len(compared) == 12
    for family in FAMILIES:
        check_metrics([r for r in compared if r.model == family])


def test_winner_has_the_lowest_error(spark, small, small_grids):
    scores = modeling.tune_forest(spark, small).collect()
    assert [r.num_trees for r in scores] == [1, 3]
    best, = [r for r in scores if r.is_best]
    assert best.mean_rmse == min(r.mean_rmse for r in scores)
    found = {(r.model, r.parameter): r.value for r in modeling.winning_parameters(spark, small).collect()}
    assert len(found) == 13 and found["forest", "numTrees"] == best.num_trees
    assert [found["forest", p] for p in ("maxDepth", "maxBins", "minInstancesPerNode", "minInfoGain")] == [10, 40, 5, 0]
    assert found["boosted", "maxDepth"] == 1 and found["tree", "minInstancesPerNode"] == 5


def test_boosted_stumps_beat_the_mean(spark, small):
    rows = modeling.fit_boosted_stumps(spark, small)
    miss, spread = rows.agg(F.avg((F.col("prediction") - F.col("label")) ** 2), F.var_pop("label")).first()
    assert miss < spread and rows.where("prediction is null").count() == 0


def test_application_reports_its_times(spark, small, small_grids, scratch, capsys):
    check_metrics(modeling.run_delay_application(spark, small, 1, f"{scratch}/combined").collect())
    said = capsys.readouterr().out
    assert "Ingest: " in said and "Training of tree: " in said and "forest" not in said
    assert spark.read.parquet(f"{scratch}/combined").count() > 0


@pytest.mark.parametrize("choice", [None, 0, 5, "1"])
def test_application_refuses_other_choices(spark, small, scratch, capsys, choice):
    assert modeling.run_delay_application(spark, small, choice, f"{scratch}/combined").count() == 0
    assert "must be 1" in capsys.readouterr().out
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{scratch}/combined")


def test_dropped_columns(spark, small):
    raw = read_table(spark, small, "ontime_records")
    for job, gone in ((preparation.drop_excluded, EXCLUDED_COLUMNS), (preparation.drop_leakage, LEAKAGE_COLUMNS)):
        left = job(spark, small)
        assert left.columns == [c for c in raw.columns if c not in gone]
        assert left.exceptAll(raw.select(left.columns)).count() == 0 and left.count() == raw.count()
