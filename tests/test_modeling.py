"""Model invariants: splits, folds, metrics, trees, tuning."""

import math

import pytest
from pyspark.sql import functions as F

from tarmac.operators.modeling import (cross_validate, exact_stump, fold_of, regression_metrics,
                                       split_side, tree_nodes, with_vector)
from tarmac.plans import modeling


def test_metrics_one_pass(spark):
    df = spark.createDataFrame([(3, 2.0), (0, 1.0), (5, 5.0), (8, 6.0)], "label int, prediction double")
    got = {r.metric: r.value for r in regression_metrics(df).collect()}
    assert got["r2"] == pytest.approx(0.823529, abs=1e-6)
    assert got["mse"] == pytest.approx(1.5)
    assert got["rmse"] == pytest.approx(math.sqrt(1.5))
    assert got["mae"] == pytest.approx(1.0)


def test_metrics_constant_label_has_null_r2(spark):
    df = spark.createDataFrame([(3, 2.0), (3, 4.0)], "label int, prediction double")
    assert {r.metric: r.value for r in regression_metrics(df).collect()}["r2"] is None


def test_split_and_folds_ignore_partitioning(spark):
    df = spark.range(0, 5000).select(F.lit("f.csv.bz2").alias("src_file"), F.col("id").alias("line_no"))
    a = df.select("line_no", split_side(["src_file", "line_no"]).alias("s"),
                  fold_of(["src_file", "line_no"]).alias("k"))
    b = df.repartition(17).select("line_no", split_side(["src_file", "line_no"]).alias("s"),
                                  fold_of(["src_file", "line_no"]).alias("k"))
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where(F.col("s") == "train").count() / 5000
    assert 0.67 < share < 0.73
    sizes = [r["count"] for r in a.groupBy("k").count().collect()]
    assert len(sizes) == 5 and min(sizes) > 900


def test_exact_stump_brute_force(spark):
    import random
    rnd = random.Random(3)
    rows = [(rnd.randint(1, 4), rnd.randint(0, 2), rnd.randint(-10, 30)) for _ in range(200)]
    df = spark.createDataFrame(rows, "a int, b int, y int")
    got = exact_stump(df, ["a", "b"], "y").collect()[0]
    best = None
    for fi, f in enumerate(["a", "b"]):
        vals = sorted({r[fi] for r in rows})
        for lo, hi in zip(vals, vals[1:]):
            t = (lo + hi) / 2
            left = [r[2] for r in rows if r[fi] <= t]
            right = [r[2] for r in rows if r[fi] > t]
            sse = sum((v - sum(left) / len(left)) ** 2 for v in left) + \
                sum((v - sum(right) / len(right)) ** 2 for v in right)
            if best is None or sse < best[0] - 1e-9:
                best = (sse, f, t, len(left), len(right))
    assert (got.feature_name, got.threshold, got.left_count, got.right_count) == best[1:]


def test_exact_stump_without_candidates(spark):
    df = spark.createDataFrame([(1, 5), (1, 7)], "a int, y int")
    got = exact_stump(df, ["a"], "y").collect()[0]
    assert got.feature_name is None and got.left_count == 2 and got.right_count == 0


def test_tree_node_table_is_consistent(spark):
    import random
    rnd = random.Random(5)
    rows = [([float(rnd.randint(0, 9)), float(rnd.randint(0, 3))], float(rnd.randint(0, 50))) for _ in range(500)]
    df = with_vector(spark.createDataFrame(rows, "features array<double>, label_d double"))
    model = modeling.tree_estimator(maxDepth=3).fit(df)
    nodes = {r.node_id: r for r in tree_nodes(model, ["x", "z"]).collect()}
    assert nodes[0].parent_id is None and nodes[0].n_rows == 500
    for n in nodes.values():
        kids = [c for c in nodes.values() if c.parent_id == n.node_id]
        if kids:
            assert n.feature_name in ("x", "z") and n.threshold is not None
            assert sum(k.n_rows for k in kids) == n.n_rows and len(kids) == 2
        else:
            assert n.feature_name is None
        assert n.depth <= 3


def test_cross_validation_marks_one_best(spark):
    import random
    rnd = random.Random(9)
    rows = [(f"f{i % 3}", i, [float(rnd.randint(0, 9))], float(rnd.randint(0, 20))) for i in range(400)]
    df = with_vector(spark.createDataFrame(rows, "src_file string, line_no long, features array<double>, label_d double"))
    df = df.withColumn("fold", fold_of(["src_file", "line_no"]))
    grid = [{"maxDepth": 1}, {"maxDepth": 3}]
    t = cross_validate(modeling.tree_estimator(), grid, df, "fold", 2, 5, 7, [("maxDepth", "max_depth", "int")])
    scores = t.scores.collect()
    assert len(scores) == 2 and sum(r.is_best for r in scores) == 1
    best = [r for r in scores if r.is_best][0]
    assert best.mean_rmse == min(r.mean_rmse for r in scores)
    assert t.best_params["maxDepth"] == best.max_depth


def test_grids_have_the_documented_sizes():
    assert len(modeling.TREE_GRID) == 96
    assert len(modeling.FOREST_GRID) == 9
    assert len(modeling.BOOSTED_GRID) == 12


def test_default_tree_predictions(spark, small):
    preds = modeling.fit_tree(spark, small)
    rows = preds.collect()
    assert len({r.prediction for r in rows}) <= 32
    test_rows = modeling.train_test_split(spark, small).where(F.col("side") == "test").count()
    assert len(rows) == test_rows


def test_application_rejects_bad_choice(spark, small):
    assert modeling.run_delay_application(spark, small, choice=7).count() == 0


def test_boosted_round_prefixes_score_like_separate_fits(spark):
    from pyspark.ml.evaluation import RegressionEvaluator
    import random
    rnd = random.Random(11)
    rows = [(f"f{i % 4}", i, [float(rnd.randint(0, 9)), float(rnd.randint(0, 5))], float(rnd.randint(0, 40)))
            for i in range(600)]
    df = with_vector(spark.createDataFrame(rows, "src_file string, line_no long, features array<double>, label_d double"))
    df = df.withColumn("fold", fold_of(["src_file", "line_no"])).cache()
    from tarmac.operators.modeling import tune_boosted_rounds
    t = tune_boosted_rounds(modeling.boosted_estimator, df, [3, 6], [0.1, 0.3], "fold", 5, 2)
    got = {(r.rounds, r.step_size): r.mean_rmse for r in t.scores.collect()}
    ev = RegressionEvaluator(metricName="rmse", labelCol="label_d")
    for (r, s), score in got.items():
        per = []
        for k in range(5):
            m = modeling.boosted_estimator(maxIter=r, stepSize=s).fit(df.where(F.col("fold") != k))
            per.append(ev.evaluate(m.transform(df.where(F.col("fold") == k))))
        assert score == pytest.approx(sum(per) / 5, rel=1e-9)


def test_boosted_tuning_fits_only_the_winner(spark):
    """Candidates are scored from sums over pairs of bins, so their number costs no fits; a skewed feature keeps its rare values."""
    from tarmac.operators.modeling import cut_points, tune_boosted_rounds
    # Made-up rows: the second feature is 1 in one row of fifty, and shifts the label there.
    df = with_vector(spark.range(3000).selectExpr("array(double(id % 7), double(id % 50 = 0), double(id)) AS features",
                                                  "double(id % 7 + 90 * int(id % 50 = 0)) AS label_d", "int(id div 50 % 5) AS fold"))
    made = []

    def make(**params):
        made.append(params)
        return modeling.boosted_estimator(**params)

    tuned = tune_boosted_rounds(make, df, [1, 8], [0.1, 0.4])
    assert [p for p in made if p] == [tuned.best_params] == [{"maxIter": 8, "stepSize": 0.4}]
    assert min(r.mean_rmse for r in tuned.scores.collect()) < 1
    cuts = cut_points(df, "vec", 3, 32)
    assert cuts[0].tolist() == [0.5, 1.5, 2.5, 3.5, 4.5, 5.5] and cuts[1].tolist() == [0.5] and len(cuts[2]) == 31


def test_tree_depth_cuts_score_like_separate_fits(spark):
    import random
    from tarmac.operators.modeling import tune_tree
    rnd = random.Random(13)
    rows = [(f"f{i % 4}", i, [float(rnd.randint(0, 30)), float(rnd.randint(0, 6)), float(rnd.random())],
             float(rnd.randint(-20, 60))) for i in range(800)]
    df = with_vector(spark.createDataFrame(rows, "src_file string, line_no long, features array<double>, label_d double"))
    df = df.withColumn("fold", fold_of(["src_file", "line_no"])).cache()
    grid = [{"maxDepth": d, "maxBins": b, "minInstancesPerNode": m, "minInfoGain": g}
            for d in (1, 2, 4) for b in (8, 16) for m in (1, 5) for g in (0.0, 3.0, 8.0)]
    cols = [("maxDepth", "max_depth", "int"), ("maxBins", "max_bins", "int"),
            ("minInstancesPerNode", "min_rows_per_node", "int"), ("minInfoGain", "min_gain", "double")]
    fast = tune_tree(modeling.tree_estimator, df, grid, "fold", 5, 4, "label_d", cols)
    slow = cross_validate(modeling.tree_estimator(), grid, df, "fold", 4, 5, 7, cols)
    a = {(r.max_depth, r.max_bins, r.min_rows_per_node, r.min_gain): r.mean_rmse for r in fast.scores.collect()}
    b = {(r.max_depth, r.max_bins, r.min_rows_per_node, r.min_gain): r.mean_rmse for r in slow.scores.collect()}
    assert a.keys() == b.keys()
    for key in a:
        assert a[key] == pytest.approx(b[key], rel=1e-9), key
    assert fast.best_params == slow.best_params


def test_tree_tuning_fits_only_the_winner(spark):
    """All candidates are scored from sums taken level by level, so neither folds nor bins nor leaf sizes cost fits."""
    from tarmac.operators.modeling import tune_tree
    df = with_vector(spark.range(900).selectExpr("array(double(id % 7), double(id % 90)) AS features",
                                                 "double(int(id % 7 > 3) * 20 + id % 3) AS label_d", "int(id div 9 % 5) AS fold"))
    made = []

    def make(**params):
        made.append(params)
        return modeling.tree_estimator(**params)

    grid = [{"maxDepth": d, "maxBins": b, "minInstancesPerNode": m} for d in (1, 3) for b in (8, 16) for m in (1, 400)]
    tuned = tune_tree(make, df, grid, param_columns=[("maxDepth", "max_depth", "int"), ("minInstancesPerNode", "least", "int")])
    assert [p for p in made if p] == [tuned.best_params] and tuned.best_model.depth >= 1
    assert {r.mean_rmse > 5 for r in tuned.scores.collect() if r.least == 400} == {True}  # no split leaves 400 rows on both sides
    assert min(r.mean_rmse for r in tuned.scores.collect()) < 1


def test_forest_sizes_share_their_trees(spark):
    import random
    from tarmac.operators.modeling import tune_forest_sizes
    rnd = random.Random(17)
    rows = [(f"f{i % 4}", i, [float(rnd.randint(0, 30)), float(rnd.randint(0, 6)), float(rnd.random())],
             float(rnd.randint(-20, 60))) for i in range(600)]
    df = with_vector(spark.createDataFrame(rows, "src_file string, line_no long, features array<double>, label_d double"))
    df = df.withColumn("fold", fold_of(["src_file", "line_no"])).cache()
    grid = [{"numTrees": n, "subsamplingRate": 0.8} for n in (1, 2, 6)]
    made = []

    def make(**params):
        made.append(params["numTrees"])
        return modeling.forest_estimator(maxDepth=3, **params)

    fast = tune_forest_sizes(make, df, grid, "fold", 5, 4, param_columns=modeling.FOREST_COLUMNS)
    assert sorted(made[:-1]) == [1] * 5 + [6] * 5 and made[-1] == fast.best_params["numTrees"]
    slow = cross_validate(modeling.forest_estimator(maxDepth=3), grid, df, "fold", 4, 5, 7, modeling.FOREST_COLUMNS)
    a, b = ({r.num_trees: r.mean_rmse for r in t.scores.collect()} for t in (fast, slow))
    assert a[1] == pytest.approx(b[1], rel=1e-9) and a[6] == pytest.approx(b[6], rel=1e-9)
    assert a[2] == pytest.approx(b[2], rel=0.1)


def test_training_rows_are_dealt_into_parts_that_a_task_can_hold(spark):
    rows = spark.range(0, 1000, 1, 2)
    assert modeling.in_parts(rows, 500) is rows
    parts = modeling.in_parts(rows, 100)
    assert parts.rdd.getNumPartitions() == 10 and parts.count() == 1000


def test_a_task_reads_no_more_than_it_can_hold_of_flights():
    """While trees are boosted, a training row of the 13 features takes about 350 bytes of what a task reads."""
    assert modeling.ROWS_PER_TASK * 350 < 200e6


def test_one_full_part_is_dealt_out_though_others_are_nearly_empty(spark):
    rows = spark.range(0, 1000, 1, 1).union(spark.range(0, 10, 1, 10))
    dealt = modeling.in_parts(rows, 200)
    held = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 1010 and max(held) <= 220
    assert modeling.in_parts(spark.range(0), 200).count() == 0


def test_deep_forests_are_the_same_with_remembered_nodes(spark):
    import random
    rnd = random.Random(19)
    rows = [([float(rnd.randint(0, 30)), float(rnd.randint(0, 6))], float(rnd.randint(-20, 60))) for _ in range(500)]
    df = with_vector(spark.createDataFrame(rows, "features array<double>, label_d double")).cache()
    tuned = modeling.FAMILIES["forest"][0](numTrees=3, subsamplingRate=0.8)
    assert tuned.getCacheNodeIds()
    plain = modeling.forest_estimator(**modeling.FOREST_FIXED, numTrees=3, subsamplingRate=0.8)
    assert tuned.fit(df).toDebugString.split("\n")[1:] == plain.fit(df).toDebugString.split("\n")[1:]
