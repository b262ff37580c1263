"""Delay-model jobs: split, fit, tune, evaluate and explain.

The prepared, assembled rows are written once, as Parquet, into the shared
checkpoint folder (cutting the preparation lineage): every fit reads from there
the features and labels of its own folds, and keeps them in the compact form
that trees are grown from.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.modeling import (exact_stump, fold_of, importance_table,
                                       params_table, regression_metrics, split_side, tree_nodes,
                                       tune_boosted_rounds, tune_forest_sizes, with_vector)
from tarmac.operators.modeling import tune_tree as grow_and_cut_trees
from tarmac.plans.encodings import assemble
from tarmac.plans.layout import FEATURES, LABEL, ROW_KEY, SEED, TRAIN_PERCENT
from tarmac.plans.prepare import FittedPreparation, prepare
from tarmac.plans.sqltext import prepared_ctes
from tarmac.sources.storage import freeze, scratch_path
from tarmac.sources.tables import read_table

log = logging.getLogger(__name__)

RECORDS = "ontime_records"

# A single tree's settings where none are tuned.
DEFAULT_TREE = {"maxDepth": 5, "maxBins": 32, "minInstancesPerNode": 1, "minInfoGain": 0.0}

# Candidate grids of the tuned model families.
TREE_GRID = [{"maxDepth": d, "maxBins": b, "minInstancesPerNode": m, "minInfoGain": g}
             for d in (3, 5, 7, 10) for b in (32, 35, 40) for m in (1, 3, 5, 7) for g in (0.0, 0.2)]
FOREST_FIXED = {"maxDepth": 10, "maxBins": 40, "minInstancesPerNode": 5, "minInfoGain": 0.0}
FOREST_GRID = [{"numTrees": n, "subsamplingRate": r} for n in (10, 20, 35) for r in (0.6, 0.8, 1.0)]
BOOSTED_ROUNDS = [10, 20, 35, 50]
BOOSTED_STEPS = [0.1, 0.2, 0.3]
BOOSTED_GRID = [{"maxIter": i, "stepSize": s} for i in BOOSTED_ROUNDS for s in BOOSTED_STEPS]

TREE_COLUMNS = [("maxDepth", "max_depth", "int"), ("maxBins", "max_bins", "int"),
                ("minInstancesPerNode", "min_rows_per_node", "int"), ("minInfoGain", "min_gain", "double")]
FOREST_COLUMNS = [("numTrees", "num_trees", "int"), ("subsamplingRate", "subsampling_rate", "double")]
BOOSTED_COLUMNS = [("maxIter", "rounds", "int"), ("stepSize", "step_size", "double")]

# Features whose split points a depth-one tree can enumerate exactly.
STUMP_FEATURES = ["Month", "DayofMonth", "DayOfWeek", "Origin_cat", "Dest_cat"]


# Training rows of a task while trees are grown: at about 350 bytes a row, under 200 MB.
ROWS_PER_TASK = 500_000


@dataclass
class TrainingSets:
    """Assembled rows split into training (with folds) and test sides."""

    train: DataFrame
    test: DataFrame
    feature_names: list
    fitted: FittedPreparation | None = None
    key: Sequence[str] = tuple(ROW_KEY)

    def release(self):
        """Drop training rows that the caller has cached (the written copy stays readable)."""
        self.train.unpersist()


def split_rows(prepared: DataFrame, key: Sequence[str] = ROW_KEY) -> DataFrame:
    """Prepared rows with their side: 'train' or 'test', about 70/30, seed 7."""
    return prepared.withColumn("side", split_side(key, SEED, TRAIN_PERCENT))


def training_sets(prepared: DataFrame, fitted: FittedPreparation | None = None,
                  key: Sequence[str] = ROW_KEY) -> TrainingSets:
    """Prepared rows, named by ``key``, ready for fitting and testing models."""
    names = [c for c in FEATURES if c in prepared.columns]
    path = scratch_path(prepared.sparkSession, "examples")
    split_rows(assemble(prepared, names, key), key).withColumn("fold", fold_of(key, SEED, 5)).write.parquet(path)
    rows = with_vector(prepared.sparkSession.read.parquet(path)).withColumn("label_d", F.col("label").cast("double"))
    train = in_parts(rows.where(F.col("side") == "train").select("vec", "label", "label_d", "fold"), ROWS_PER_TASK)
    test = rows.where(F.col("side") == "test").drop("fold")
    return TrainingSets(train, test, names, fitted, key)


def in_parts(rows: DataFrame, most: int) -> DataFrame:
    """``rows``, dealt out anew and evenly where one task would read more than about ``most`` of them."""
    held = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]  # one number per task
    if max(held, default=0) <= most:
        return rows
    return freeze(rows.repartition(-(-sum(held) // most)))


def flight_training_sets(spark: SparkSession, folder: str) -> TrainingSets:
    prepared, fitted = prepare(read_table(spark, folder, RECORDS))
    return training_sets(prepared, fitted)


# ---------------------------------------------------------------- estimators

def tree_estimator(**params):
    from pyspark.ml.regression import DecisionTreeRegressor
    return DecisionTreeRegressor(featuresCol="vec", labelCol="label_d", seed=SEED, **params)


def forest_estimator(**params):
    from pyspark.ml.regression import RandomForestRegressor
    return RandomForestRegressor(featuresCol="vec", labelCol="label_d", seed=SEED, **params)


def boosted_estimator(**params):
    from pyspark.ml.regression import GBTRegressor
    return GBTRegressor(featuresCol="vec", labelCol="label_d", seed=SEED, maxDepth=1,
                        lossType="squared", subsamplingRate=1.0, featureSubsetStrategy="all", **params)


FAMILIES = {
    "tree": (lambda: tree_estimator(), TREE_GRID, TREE_COLUMNS),
    # Deep trees: remembering each row's node is quicker than sending every row down every tree again per level.
    "forest": (lambda **params: forest_estimator(cacheNodeIds=True, **FOREST_FIXED, **params), FOREST_GRID, FOREST_COLUMNS),
    "boosted": (lambda: boosted_estimator(), BOOSTED_GRID, BOOSTED_COLUMNS),
}


def predictions(model, rows: DataFrame, key: Sequence[str] = ROW_KEY) -> DataFrame:
    return model.transform(rows).select(*key, "label", "prediction")


# ---------------------------------------------------------------- reports

@dataclass
class Report:
    """Everything one tuned model family reports."""

    family: str
    metrics: DataFrame
    scores: DataFrame
    params: DataFrame
    model: object
    fit_seconds: float
    best_params: dict
    importances: DataFrame | None = None
    rules: DataFrame | None = None
    positions: DataFrame | None = None
    extra: dict = field(default_factory=dict)


def feature_position_table(spark: SparkSession, names) -> DataFrame:
    return spark.createDataFrame([(i, f"feature {i}", n) for i, n in enumerate(names)],
                                 "position int, feature_label string, feature_name string")


def default_parallelism(spark: SparkSession, parts: int = 1) -> int:
    """Candidates fitted at once during tuning: what fills the cluster's task slots twice with
    inputs of ``parts`` partitions, at most 8.  Each holds its own copy of the rows in memory."""
    return max(1, min(8, 2 * spark.sparkContext.defaultParallelism // parts))


def tune_report(family: str, sets: TrainingSets, parallelism: int | None = None) -> Report:
    """Cross-validate a family's grid on the training side, refit the winner on
    all training rows, and score it on the test side."""
    make, grid, columns = FAMILIES[family]
    spark = sets.train.sparkSession
    parallelism = parallelism or default_parallelism(spark, max(1, sets.train.rdd.getNumPartitions()))
    started = time.time()
    if family == "boosted":
        tuning = tune_boosted_rounds(boosted_estimator, sets.train, BOOSTED_ROUNDS, BOOSTED_STEPS,
                                     "fold", 5, parallelism)
    elif family == "tree":
        tuning = grow_and_cut_trees(tree_estimator, sets.train, grid, "fold", 5, parallelism, "label_d", columns)
    else:
        tuning = tune_forest_sizes(make, sets.train, grid, "fold", 5, parallelism, "label_d", "vec", columns)
    fit_seconds = time.time() - started
    log.info("%s: tuned %d candidates in %.1f s", family, len(grid), fit_seconds)
    model = tuning.best_model
    metrics = regression_metrics(predictions(model, sets.test, sets.key))
    report = Report(family, metrics, tuning.scores, params_table(spark, tuning.best_params), model,
                    fit_seconds, tuning.best_params, positions=feature_position_table(spark, sets.feature_names))
    if family == "tree":
        report.rules = tree_nodes(model, sets.feature_names)
    else:
        report.importances = importance_table(spark, model.featureImportances, sets.feature_names)
    return report


def compare(sets: TrainingSets, families=("tree", "forest", "boosted"), parallelism: int | None = None,
            report: Callable[[Report], None] = lambda r: None) -> DataFrame:
    """Held-out metrics of the tuned families side by side on one shared split; ``report`` is told of each as it is done."""
    out = None
    for fam in families:
        r = tune_report(fam, sets, parallelism)
        report(r)
        m = r.metrics.select(F.lit(fam).alias("model"), "metric", "value")
        m = freeze(m)
        out = m if out is None else out.unionByName(m)
    return out


# ---------------------------------------------------------------- jobs

def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each prepared row's side, 'train' or 'test'."""
    prepared, _ = prepare(read_table(spark, folder, RECORDS))
    return split_rows(prepared).select(*ROW_KEY, "side")


_SIDE_SQL = ("CASE WHEN CAST(('0x' || substr(md5('7:' || src_file || ':' || CAST(line_no AS VARCHAR)), 1, 8)) "
             "AS UBIGINT) % 100 < 70 THEN 'train' ELSE 'test' END")

TRAIN_TEST_SPLIT_SQL = ("WITH " + prepared_ctes()
                        + f"\nSELECT src_file, line_no, {_SIDE_SQL} AS side FROM prepared")

MAKE_TRAINING_SETS_SQL = ("WITH " + prepared_ctes() + f"\nSELECT src_file, line_no, {_SIDE_SQL} AS side, ["
                          + ", ".join(f'CAST("{c}" AS DOUBLE)' for c in FEATURES)
                          + "] AS features, ArrDelay AS label FROM prepared")


def make_training_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows with side, the 13-feature array and the label."""
    prepared, _ = prepare(read_table(spark, folder, RECORDS))
    return split_rows(assemble(prepared)).select(*ROW_KEY, "side", "features", "label")


def cross_validation_folds(spark: SparkSession, folder: str) -> DataFrame:
    """The fold (0-4) of every training row."""
    prepared, _ = prepare(read_table(spark, folder, RECORDS))
    return (split_rows(prepared).where(F.col("side") == "train")
            .select(*ROW_KEY, fold_of(ROW_KEY, SEED, 5).alias("fold")))


def _fit_default(spark, folder, estimator) -> DataFrame:
    sets = flight_training_sets(spark, folder)
    model = estimator.fit(sets.train)
    sets.release()
    return predictions(model, sets.test)


def fit_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Test-row predictions of one default regression tree (depth 5, 32 bins)."""
    return _fit_default(spark, folder, tree_estimator(**DEFAULT_TREE))


def fit_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Test-row predictions of a default random forest (20 bootstrapped trees of depth 5)."""
    return _fit_default(spark, folder, forest_estimator(numTrees=20, maxDepth=5, maxBins=32,
                                                        bootstrap=True))


def fit_boosted_stumps(spark: SparkSession, folder: str) -> DataFrame:
    """Test-row predictions of 20 boosted depth-one trees with step size 0.1."""
    return _fit_default(spark, folder, boosted_estimator(maxIter=20, stepSize=0.1))


def _stump_inputs(spark, folder):
    prepared, _ = prepare(read_table(spark, folder, RECORDS))
    return split_rows(prepared)


def fit_stump_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The exact best depth-one tree of arrival delay over the low-cardinality features."""
    rows = _stump_inputs(spark, folder)
    return exact_stump(rows.where(F.col("side") == "train"), STUMP_FEATURES, LABEL)


def stump_test_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """r2, mse, rmse and mae of the exact depth-one tree on the test rows."""
    # Read twice (fit on training rows, score test rows): checkpoint once.
    rows = freeze(_stump_inputs(spark, folder).select(*ROW_KEY, "side", LABEL, *STUMP_FEATURES))
    stump = exact_stump(rows.where(F.col("side") == "train"), STUMP_FEATURES, LABEL).collect()[0]
    test = rows.where(F.col("side") == "test")
    if stump["feature_name"] is None:
        pred = F.lit(stump["left_prediction"])
    else:
        pred = F.when(F.col(stump["feature_name"]).cast("double") <= F.lit(stump["threshold"]),
                      F.lit(stump["left_prediction"])).otherwise(F.lit(stump["right_prediction"]))
    return regression_metrics(test.select(F.col(LABEL).alias("label"), pred.alias("prediction")))


def _stump_sql(final: str) -> str:
    feats = " UNION ALL ".join(f"SELECT '{f}' AS feature_name, {i} AS fo, CAST(\"{f}\" AS DOUBLE) AS x, "
                               f"CAST(ArrDelay AS DOUBLE) AS y FROM tr" for i, f in enumerate(STUMP_FEATURES))
    return ("WITH " + prepared_ctes() + f""",
tr AS (SELECT * FROM prepared WHERE {_SIDE_SQL} = 'train'),
te AS (SELECT * FROM prepared WHERE {_SIDE_SQL} = 'test'),
tot AS (SELECT count(*) AS tn, sum(CAST(ArrDelay AS DOUBLE)) AS ts, sum(CAST(ArrDelay AS DOUBLE) * ArrDelay) AS tss FROM tr),
v AS (SELECT feature_name, fo, x, count(*) AS n, sum(y) AS s, sum(y * y) AS ss FROM ({feats}) GROUP BY 1, 2, 3),
run AS (SELECT *, sum(n) OVER w AS nL, sum(s) OVER w AS sL, sum(ss) OVER w AS ssL, lead(x) OVER w AS nx
        FROM v WINDOW w AS (PARTITION BY feature_name ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
c AS (SELECT feature_name, fo, (x + nx) / 2 AS threshold, nL, tn - nL AS nR, sL / nL AS lp, (ts - sL) / (tn - nL) AS rp,
             (ssL - sL * sL / nL) + ((tss - ssL) - (ts - sL) * (ts - sL) / (tn - nL)) AS sse, tss - ts * ts / tn AS parent, tn
      FROM run CROSS JOIN tot WHERE nx IS NOT NULL),
best AS (SELECT * FROM c ORDER BY sse, fo, threshold LIMIT 1)
{final}""")


FIT_STUMP_EXACT_SQL = _stump_sql(
    "SELECT feature_name, threshold, CAST(nL AS BIGINT) AS left_count, CAST(nR AS BIGINT) AS right_count, "
    "lp AS left_prediction, "
    "rp AS right_prediction, (parent - sse) / tn AS gain FROM best")

STUMP_TEST_METRICS_SQL = _stump_sql("""
, p AS (SELECT ArrDelay AS label, CASE WHEN (CASE b.feature_name WHEN 'Month' THEN te.Month WHEN 'DayofMonth' THEN te.DayofMonth
          WHEN 'DayOfWeek' THEN te.DayOfWeek WHEN 'Origin_cat' THEN te.Origin_cat ELSE te.Dest_cat END) <= b.threshold
          THEN b.lp ELSE b.rp END AS prediction FROM te CROSS JOIN best b),
m AS (SELECT avg((prediction - label) * (prediction - label)) AS mse, avg(abs(prediction - label)) AS mae, var_pop(label) AS v FROM p)
SELECT 'r2' AS metric, CASE WHEN v > 0 THEN 1 - mse / v END AS value FROM m
UNION ALL SELECT 'mse', mse FROM m UNION ALL SELECT 'rmse', sqrt(mse) FROM m UNION ALL SELECT 'mae', mae FROM m""").replace(
    "\nSELECT", "SELECT", 0)


def _tune(spark, folder, family):
    sets = flight_training_sets(spark, folder)
    report = tune_report(family, sets)
    sets.release()
    return report


def tune_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Mean five-fold RMSE of each of the 96 tree candidates, winner marked."""
    return _tune(spark, folder, "tree").scores


def tune_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Mean five-fold RMSE of each of the 9 forest candidates, winner marked."""
    return _tune(spark, folder, "forest").scores


def tune_boosted_stumps(spark: SparkSession, folder: str) -> DataFrame:
    """Mean five-fold RMSE of each of the 12 boosted-stump candidates, winner marked."""
    return _tune(spark, folder, "boosted").scores


def tree_report(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out r2, mse, rmse and mae of the tuned regression tree."""
    return _tune(spark, folder, "tree").metrics


def forest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out r2, mse, rmse and mae of the tuned random forest."""
    return _tune(spark, folder, "forest").metrics


def boosted_report(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out r2, mse, rmse and mae of the tuned boosted stumps."""
    return _tune(spark, folder, "boosted").metrics


def feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """The tuned forest's feature importances by name, highest first."""
    return _tune(spark, folder, "forest").importances


def tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The tuned tree as a node table with named split features and thresholds."""
    return _tune(spark, folder, "tree").rules


def compare_model_families(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out metrics of the tuned tree, forest and boosted stumps on one shared split."""
    sets = flight_training_sets(spark, folder)
    result = compare(sets)
    sets.release()
    return result


# ---------------------------------------------------------------- the application

MODEL_CHOICES = {1: ("tree",), 2: ("forest",), 3: ("boosted",), 4: ("tree", "forest", "boosted")}


def run_delay_application(spark: SparkSession, folder: str, choice: int | None = None,
                          out: str | None = None) -> DataFrame:
    """The application: validate the model choice (1 tree, 2 forest, 3 boosted
    stumps, 4 all; any other value, or none, ends the run with a message and an empty table), ingest
    the delivery files to Parquet, then tune and evaluate the chosen families on one split.

    Prints how long the ingest and each family's training took."""
    if choice not in MODEL_CHOICES:
        print(f"The model choice must be 1 (tree), 2 (forest), 3 (boosted stumps) or 4 (all), not {choice!r}.")
        return spark.createDataFrame([], "model string, metric string, value double")
    from tarmac.plans.ingest import ingest_flight_files

    started = time.time()
    combined = ingest_flight_files(spark, folder, out)
    print(f"Ingest: {time.time() - started:.1f} s")
    sets = training_sets(combined)
    result = compare(sets, MODEL_CHOICES[choice], report=lambda r: print(f"Training of {r.family}: {r.fit_seconds:.1f} s"))
    sets.release()
    return result


def run_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """The application with every model family chosen."""
    return run_delay_application(spark, folder, choice=4)


def winning_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """The parameter values with which each model family did best, fixed ones included."""
    sets = flight_training_sets(spark, folder)
    fixed = {"tree": {}, "forest": FOREST_FIXED, "boosted": {"maxDepth": 1}}
    rows = [(family, name, float(value)) for family in FAMILIES
            for name, value in (fixed[family] | tune_report(family, sets).best_params).items()]
    sets.release()
    return spark.createDataFrame(rows, "model string, parameter string, value double")
