"""Splitting, fitting, tuning and evaluating regression models.

Models are Spark ML estimators (distributed histogram-based trees).  What
this module adds is partitioning-independent splits and folds, one-pass
metrics, exact depth-one trees in SQL, and result tables (scores, node
tables, importances) as DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.hashing import hash_bucket
from tarmac.operators.tree_growth import grow_trees
from tarmac.sources.storage import freeze, scratch_path


def split_side(key: Sequence[str], seed: int = 7, train_percent: int = 70) -> Column:
    """'train' or 'test' from the MD5 of ``"<seed>:<key parts>"``: reproducible and
    independent of partitioning."""
    bucket = hash_bucket(str(seed), [F.col(c) for c in key], 100)
    return F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test"))


def fold_of(key: Sequence[str], seed: int = 7, folds: int = 5) -> Column:
    """Cross-validation fold in ``[0, folds)``, hashed with another salt than the split."""
    return hash_bucket(f"fold-{seed}", [F.col(c) for c in key], folds)


def with_vector(df: DataFrame, array_col: str = "features", out: str = "vec") -> DataFrame:
    """Add an ML vector built from an array-of-doubles column (plain numeric features)."""
    from pyspark.ml.functions import array_to_vector
    return df.withColumn(out, array_to_vector(F.col(array_col)))


def regression_metrics(scored: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """r2, mse, rmse, mae in one pass; r2 is null when the labels do not vary."""
    err = F.col(prediction) - F.col(label).cast("double")
    agg = scored.agg(F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                     F.var_pop(F.col(label).cast("double")).alias("v"))
    return agg.selectExpr(
        "stack(4, 'r2', CASE WHEN v > 0 THEN 1 - mse / v END, 'mse', mse, "
        "'rmse', sqrt(mse), 'mae', mae) AS (metric, value)")


def error_table(scored: DataFrame, segments: dict[str, Column], guess: float) -> DataFrame:
    """Errors of ``prediction`` against ``label`` over all rows and over the rows of each value of each segment.

    Returns ``column_name`` (``all``, with a null ``value``, or a segment's name), ``value``, ``n_test``, ``mean_label``,
    ``bias``, ``mae`` and ``rmse``, and ``baseline_mae`` and ``baseline_rmse``, the errors of always predicting ``guess``."""
    groups = [F.struct(F.lit(name).alias("column_name"), value.cast("double").alias("value"))
              for name, value in {"all": F.lit(None), **segments}.items()]
    miss, flat = F.col("prediction") - F.col("label"), F.lit(guess) - F.col("label")
    return (scored.select("label", "prediction", F.explode(F.array(*groups)).alias("_g")).groupBy("_g.column_name", "_g.value")
            .agg(F.count(F.lit(1)).alias("n_test"), F.avg("label").alias("mean_label"), F.avg(miss).alias("bias"),
                 F.avg(F.abs(miss)).alias("mae"), F.sqrt(F.avg(miss * miss)).alias("rmse"),
                 F.avg(F.abs(flat)).alias("baseline_mae"), F.sqrt(F.avg(flat * flat)).alias("baseline_rmse")))


@dataclass
class Tuning:
    best_model: object
    scores: DataFrame
    best_params: dict


def cross_validate(estimator, grid: list[dict], train: DataFrame, fold_col: str = "fold",
                   parallelism: int = 4, folds: int = 5, seed: int = 7,
                   param_columns: Sequence[tuple[str, str, str]] = ()) -> Tuning:
    """Score every parameter map of ``grid`` by mean held-out RMSE over the folds
    of ``fold_col``; refit the best (first lowest) on all of ``train``.

    ``param_columns`` names output columns: ``(param name, column name, SQL type)``."""
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.tuning import CrossValidator

    maps = [{estimator.getParam(k): v for k, v in g.items()} for g in grid]
    evaluator = RegressionEvaluator(metricName="rmse", labelCol=estimator.getLabelCol(),
                                    predictionCol=estimator.getPredictionCol())
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=maps, evaluator=evaluator,
                        numFolds=folds, foldCol=fold_col, parallelism=parallelism, seed=seed)
    model = cv.fit(train)
    scores = list(model.avgMetrics)
    best = min(range(len(scores)), key=lambda i: (scores[i], i))
    rows = []
    for i, g in enumerate(grid):
        rows.append(tuple(g[p] for p, _, _ in param_columns) + (float(scores[i]), i == best))
    schema = ", ".join(f"{c} {t}" for _, c, t in param_columns) + ", mean_rmse double, is_best boolean"
    spark = train.sparkSession
    return Tuning(model.bestModel, spark.createDataFrame(rows, schema), dict(grid[best]))


def params_table(spark, params: dict) -> DataFrame:
    """Named parameter values as ``(param, value)`` text rows."""
    return spark.createDataFrame([(k, str(v)) for k, v in params.items()], "param string, value string")


def importance_table(spark, importances, names: Sequence[str]) -> DataFrame:
    """``rank, feature_name, importance``, highest first, ties by position."""
    vals = [float(v) for v in importances.toArray()]
    order = sorted(range(len(names)), key=lambda i: (-vals[i], i))
    rows = [(r + 1, names[i], vals[i]) for r, i in enumerate(order)]
    return spark.createDataFrame(rows, "rank int, feature_name string, importance double")


def tree_node_rows(model) -> list[tuple]:
    """The nodes of a fitted regression tree as ``(node_id, parent_id, is_left,
    depth, feature_index, threshold, n_rows, prediction, gain)``, inner nodes sending
    rows with ``feature <= threshold`` left.

    The model is saved to the shared checkpoint folder and its node table read
    back; it has at most 2^(depth+1) rows."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    path = scratch_path(spark, "tree")
    model.write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        "id", "prediction", "rawCount", "gain", "leftChild", "rightChild",
        F.col("split.featureIndex").alias("fi"),
        F.try_element_at("split.leftCategoriesOrThreshold", F.lit(1)).alias("thr")).collect()
    by_id = {r["id"]: r for r in nodes}
    parent, is_left, depth = {0: None}, {0: None}, {0: 0}
    stack = [0]
    while stack:
        i = stack.pop()
        r = by_id[i]
        for child, left in ((r["leftChild"], True), (r["rightChild"], False)):
            if child is not None and child >= 0:
                parent[child], is_left[child], depth[child] = i, left, depth[i] + 1
                stack.append(child)
    rows = []
    for i in sorted(depth):
        r = by_id[i]
        inner = r["leftChild"] is not None and r["leftChild"] >= 0
        rows.append((i, parent[i], is_left[i], depth[i], int(r["fi"]) if inner else None,
                     float(r["thr"]) if inner else None, int(r["rawCount"]), float(r["prediction"]), float(r["gain"])))
    return rows


def tree_nodes(model, names: Sequence[str]) -> DataFrame:
    """One row per node of a fitted regression tree: ``node_id, parent_id,
    is_left, depth, feature_name, threshold, n_rows, prediction``."""
    from pyspark.sql import SparkSession

    rows = [(i, p, left, d, names[f] if f is not None else None, t, n, pred)
            for i, p, left, d, f, t, n, pred, _ in tree_node_rows(model)]
    schema = ("node_id int, parent_id int, is_left boolean, depth int, feature_name string, "
              "threshold double, n_rows long, prediction double")
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    return spark.createDataFrame(rows, schema)


def exact_stump(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """The exact best depth-one regression split over ``features`` (ordered numbers).

    Thresholds are midpoints between consecutive distinct values; the split
    with the lowest summed squared error wins, ties by feature order then the
    smaller threshold.  Everything is aggregated first (one row per feature
    and distinct value), so the window below sees a small table."""
    y = F.col(label).cast("double")
    # One pass: per (feature, value) sums, checkpointed; the label totals are
    # the sums over the values of any one feature.
    long = freeze(df.select(*[F.col(f).cast("double").alias(f) for f in features], y.alias("_y"))
                  .unpivot(["_y"], list(features), "feature_name", "x")
                  .groupBy("feature_name", "x")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("s"),
                       F.sum(F.col("_y") * F.col("_y")).alias("ss")))
    total = (long.where(F.col("feature_name") == features[0])
             .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.sum("s").alias("s"), F.sum("ss").alias("ss")))
    order = F.create_map(*[v for i, f in enumerate(features) for v in (F.lit(f), F.lit(i))])
    w = Window.partitionBy("feature_name").orderBy("x")
    run = (long.withColumn("nL", F.sum("n").over(w)).withColumn("sL", F.sum("s").over(w))
           .withColumn("ssL", F.sum("ss").over(w)).withColumn("next_x", F.lead("x").over(w))
           .where(F.col("next_x").isNotNull()))
    tot = total.collect()[0]  # one row: count, sum and sum of squares of the label
    if not tot["n"]:
        cand = run.withColumn("N", F.lit(0)).withColumn("S", F.lit(0.0)).withColumn("SS", F.lit(0.0))
    else:
        cand = (run.withColumn("N", F.lit(int(tot["n"]))).withColumn("S", F.lit(float(tot["s"])))
                .withColumn("SS", F.lit(float(tot["ss"]))))
    nR, sR, ssR = F.col("N") - F.col("nL"), F.col("S") - F.col("sL"), F.col("SS") - F.col("ssL")
    sse_l = F.col("ssL") - F.col("sL") * F.col("sL") / F.col("nL")
    sse_r = ssR - sR * sR / nR
    scored = cand.select(
        "feature_name", ((F.col("x") + F.col("next_x")) / 2).alias("threshold"),
        F.col("nL").cast("long").alias("left_count"), nR.cast("long").alias("right_count"),
        (F.col("sL") / F.col("nL")).alias("left_prediction"), (sR / nR).alias("right_prediction"),
        ((F.col("SS") - F.col("S") * F.col("S") / F.col("N")) - sse_l - sse_r).alias("_drop"),
        (sse_l + sse_r).alias("_sse"), order[F.col("feature_name")].alias("_fo"), "N")
    best = scored.orderBy("_sse", "_fo", "threshold").limit(1)
    best = best.select("feature_name", "threshold", "left_count", "right_count", "left_prediction",
                       "right_prediction", (F.col("_drop") / F.col("N")).alias("gain"))
    # With no candidate threshold: no split, every row on the left.
    fallback = total.select(F.lit(None).cast("string").alias("feature_name"),
                            F.lit(None).cast("double").alias("threshold"),
                            F.col("n").cast("long").alias("left_count"), F.lit(0).cast("long").alias("right_count"),
                            (F.col("s") / F.col("n")).alias("left_prediction"),
                            F.lit(None).cast("double").alias("right_prediction"),
                            F.lit(0.0).alias("gain"))
    return best.unionByName(fallback).orderBy(F.col("feature_name").isNull()).limit(1)


def cut_points(train: DataFrame, features: str, size: int, bins: int) -> list[np.ndarray]:
    """Where each feature is cut into at most ``bins``: between all its values if there are no more, else at quantiles.

    Values that fewer than one in a thousand rows have may share a bin with their neighbour."""
    from pyspark.ml.functions import vector_to_array

    values = vector_to_array(features)
    columns = train.select(*[values[j].alias(f"f{j}") for j in range(size)])
    cuts = []
    for found in columns.approxQuantile(columns.columns, [i / 1000 for i in range(1001)], 0.0005):
        seen = np.unique(found)
        if len(seen) > bins:
            cuts.append(np.unique(np.array(found)[np.arange(1, bins) * 1000 // bins]))
        else:
            cuts.append((seen[1:] + seen[:-1]) / 2)
    return cuts


def pair_sums(train: DataFrame, cuts: Sequence[np.ndarray], fold_col: str, folds: int, label: str, features: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per fold, over bins of the features side by side: how many rows have both of two bins, the sum of their
    labels per bin, and the sum of all squared labels.  One scan; a task holds and sends on these sums only."""
    from pyspark.ml.functions import vector_to_array

    width = max(len(c) for c in cuts) + 1
    d, shape = len(cuts), (len(cuts), len(cuts), folds, width, width)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, labels, squares = np.zeros(shape), np.zeros((d, folds, width)), np.zeros(folds)
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, d)
            y, fold = batch.column(1).to_numpy(), batch.column(2).to_numpy().astype(np.int64)
            own = [np.searchsorted(c, x[:, j]) for j, c in enumerate(cuts)]  # a value on a cut lies below it
            squares += np.bincount(fold, y * y, folds)
            for j in range(d):
                first = fold * width + own[j]
                labels[j] += np.bincount(first, y, folds * width).reshape(folds, width)
                for k in range(j, d):
                    both[j, k] += np.bincount(first * width + own[k], minlength=folds * width * width).reshape(folds, width, width)
        yield pa.record_batch([pa.array([np.concatenate([a.ravel() for a in (both, labels, squares)]).tobytes()], pa.binary())], names=["sums"])

    sums = (train.select(vector_to_array(features), label, fold_col).mapInArrow(add_up, "sums binary")
            .rdd.map(lambda r: np.frombuffer(r["sums"])).treeReduce(np.add, depth=3))
    both, labels, squares = np.split(sums, np.cumsum([math.prod(shape), d * folds * width]))
    both = both.reshape(shape).transpose(2, 0, 3, 1, 4).reshape(folds, d * width, d * width)
    upper = np.kron(np.triu(np.ones((d, d)), 1), np.ones((width, width)))
    return both + (both * upper).transpose(0, 2, 1), labels.reshape(d, folds, width).transpose(1, 0, 2).reshape(folds, -1), squares


def boosted_stumps(both: np.ndarray, labels: np.ndarray, size: int, rounds: int, step: float) -> Iterator[np.ndarray]:
    """After each round of boosting depth-one trees on squared error, what the model adds for every bin of ``size`` features.

    A sum of such trees is a sum of one function per feature, so what is left of the labels in a bin follows from
    how often its rows lie in the others (``both``).  Like Spark's, the first tree counts in full, and the later ones are fitted to the
    slope of the error, which is twice what is left."""
    count, added = both.diagonal().reshape(size, -1), np.zeros(len(labels))
    below = np.cumsum(count, axis=1)[:, :-1]
    above = count[0].sum() - below
    for i in range(rounds):
        left = (labels - both @ added).reshape(size, -1)
        total, low = left[0].sum(), np.cumsum(left, axis=1)[:, :-1]
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where((below > 0) & (above > 0), low**2 / below + (total - low) ** 2 / above, -np.inf)
        change, weight = np.zeros_like(left), 2 * step if i else 1.0
        if gain.size and gain.max() > total**2 / count[0].sum():
            j, cut = np.unravel_index(gain.argmax(), gain.shape)
            change[j, :cut + 1], change[j, cut + 1:] = low[j, cut] / below[j, cut], (total - low[j, cut]) / above[j, cut]
        else:
            change[0] = total / count[0].sum()
        added = added + weight * change.ravel()
        yield added


def tune_boosted_rounds(make_estimator, train: DataFrame, rounds: Sequence[int], step_sizes: Sequence[float],
                        fold_col: str = "fold", folds: int = 5, parallelism: int = 4,
                        label: str = "label_d", features: str = "vec") -> Tuning:
    """Cross-validate gradient boosting of depth-one trees over rounds x step sizes in one scan.

    All that such a model's fit and its error depend on are sums over the rows of each pair of bins of the
    features.  They are taken once per fold, and every candidate is then fitted to those of the other
    folds and scored on its own, which no longer depends on the number of rows.  All folds share their
    bins.  The winner is refitted by ``make_estimator`` on all of ``train``.  ``parallelism`` is taken as by
    the other families; no candidate needs Spark jobs of its own here."""
    first = train.select(features).first()[0]
    cuts = cut_points(train, features, len(first), make_estimator().getMaxBins())
    both, labels, squares = pair_sums(train, cuts, fold_col, folds, label, features)
    errors = {}
    for step in step_sizes:
        for k in range(folds):
            fitted = boosted_stumps(both.sum(axis=0) - both[k], labels.sum(axis=0) - labels[k], len(cuts), max(rounds), step)
            held = both[k].diagonal()[:len(both[k]) // len(cuts)].sum()
            for r, added in enumerate(fitted, 1):
                if r in rounds:
                    error = squares[k] - 2 * added @ labels[k] + added @ both[k] @ added
                    errors.setdefault((r, step), []).append(math.sqrt(max(0.0, error) / held))
    grid = [{"maxIter": r, "stepSize": s} for r in rounds for s in step_sizes]
    means = [sum(errors[g["maxIter"], g["stepSize"]]) / folds for g in grid]
    best = min(range(len(grid)), key=lambda i: (means[i], i))
    model = make_estimator(**grid[best]).fit(train)
    rows = [(g["maxIter"], float(g["stepSize"]), float(m), i == best) for i, (g, m) in enumerate(zip(grid, means))]
    scores = train.sparkSession.createDataFrame(
        rows, "rounds int, step_size double, mean_rmse double, is_best boolean")
    return Tuning(model, scores, dict(grid[best]))


def tune_forest_sizes(make_estimator, train: DataFrame, grid: list[dict], fold_col: str = "fold",
                      folds: int = 5, parallelism: int = 4, label: str = "label_d", features: str = "vec",
                      param_columns: Sequence[tuple[str, str, str]] = ()) -> Tuning:
    """Cross-validate a random-forest grid with one fit per fold and setting other
    than the number of trees.

    The trees of a forest are grown independently, each from its own sample of
    the rows, so the first r trees of a larger forest are a forest of r trees.
    Each held-out row is predicted once by every tree, and all sizes are scored
    from the running sums.  A forest of one tree looks at all features at every split, others
    at a third, so it is fitted by itself.  The winner is refitted on all of ``train``."""
    from concurrent.futures import ThreadPoolExecutor

    def setting_of(g):
        return tuple(sorted((k, v) for k, v in g.items() if k != "numTrees")), g["numTrees"] == 1

    sizes = {}
    for g in grid:
        sizes.setdefault(setting_of(g), set()).add(g["numTrees"])
    tasks = [(s, k) for s in sizes for k in range(folds)]

    def score(task):
        setting, k = task
        model = make_estimator(numTrees=max(sizes[setting]), **dict(setting[0])).fit(train.where(F.col(fold_col) != k))
        scored = train.where(F.col(fold_col) == k).select(features, label)
        for i, tree in enumerate(model.trees):
            scored = tree.setFeaturesCol(features).setPredictionCol(f"_t{i}").transform(scored)
        miss, total = {}, F.lit(0.0)
        for i in range(max(sizes[setting])):
            total = total + F.col(f"_t{i}")
            if i + 1 in sizes[setting]:
                miss[i + 1] = total / (i + 1) - F.col(label)
        errs = scored.agg(*[F.sqrt(F.avg(m * m)) for m in miss.values()]).collect()[0]
        return setting, dict(zip(miss, errs))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(score, tasks))
    means = []
    for g in grid:
        per_fold = [res[g["numTrees"]] for s, res in results if s == setting_of(g)]
        means.append(sum(per_fold) / len(per_fold))
    best = min(range(len(grid)), key=lambda i: (means[i], i))
    model = make_estimator(**grid[best]).fit(train)
    rows = [tuple(g[p] for p, _, _ in param_columns) + (float(m), i == best)
            for i, (g, m) in enumerate(zip(grid, means))]
    schema = ", ".join(f"{c} {t}" for _, c, t in param_columns) + ", mean_rmse double, is_best boolean"
    return Tuning(model, train.sparkSession.createDataFrame(rows, schema), dict(grid[best]))


def tune_tree(make_estimator, train: DataFrame, grid: list[dict], fold_col: str = "fold",
              folds: int = 5, parallelism: int = 4, label: str = "label_d",
              param_columns: Sequence[tuple[str, str, str]] = ()) -> Tuning:
    """Cross-validate a regression-tree grid over depth, bins, least leaf size and least gain, in one scan per level.

    The trees of all folds, numbers of bins and leaf sizes are grown side by side.  A node's best split depends
    only on the rows reaching it, so the tree with the deepest limit and the lowest gain holds every other one:
    cut at a smaller depth, or at splits that gain too little, it is the tree those limits would give.  Held-out rows
    are summed up per node on the way, from which all candidates are scored.  The winner is refitted by
    ``make_estimator`` on all of ``train``.  ``parallelism`` is taken as by the other families; no candidate needs
    Spark jobs of its own here."""
    from pyspark.ml.functions import vector_to_array

    plain = make_estimator()
    names = ["maxDepth", "maxBins", "minInstancesPerNode", "minInfoGain"]
    if other := {k for g in grid for k in g} - set(names):
        raise ValueError(f"trees are tuned over {names}, not over {sorted(other)}")
    settings = [tuple(g.get(k, plain.getOrDefault(k)) for k in names) for g in grid]
    depths, bins, leaf_sizes, gains = (sorted(set(values)) for values in zip(*settings))
    rows = train.select(vector_to_array(plain.getFeaturesCol()), F.col(label).cast("double"), F.col(fold_col).cast("int"))
    roots = grow_trees(rows, folds, bins, leaf_sizes, depths[-1], gains[0])
    means = []
    for depth, b, size, gain in settings:
        errors = [(roots[k, b].error(size, depth, gain), roots[k, b].held_out[0]) for k in range(folds)]
        means.append(sum(math.sqrt(max(0.0, e) / n) for e, n in errors) / folds)
    best = min(range(len(grid)), key=lambda i: (means[i], i))
    model = make_estimator(**grid[best]).fit(train)
    rows = [tuple(g[p] for p, _, _ in param_columns) + (float(m), i == best)
            for i, (g, m) in enumerate(zip(grid, means))]
    schema = ", ".join(f"{c} {t}" for _, c, t in param_columns) + ", mean_rmse double, is_best boolean"
    return Tuning(model, train.sparkSession.createDataFrame(rows, schema), dict(grid[best]))
