"""The tuned delay model as one stored thing: a tree and the preparation that its features need.

Tuning takes minutes, scoring seconds.  A stored model predicts raw flight rows in any later session,
without training and without fitting any statistic again.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.numbers import number_rule
from tarmac.operators.features import feature_array
from tarmac.operators.modeling import split_side, with_vector
from tarmac.plans.drop_folder import ingest_drop_folder
from tarmac.plans.layout import FEATURES, LABEL, ROW_KEY, SEED, TRAIN_PERCENT
from tarmac.plans.modeling import flight_training_sets, tune_report
from tarmac.plans.prepare import FittedPreparation, typed_flights
from tarmac.sources.files import write_parquet
from tarmac.sources.storage import scratch_path
from tarmac.sources.tables import read_table


@dataclass
class DelayModel:
    """A fitted tree with the columns, fill values and airport tiers that it was trained on."""

    preparation: FittedPreparation
    tree: DecisionTreeRegressionModel

    def predict(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        """Raw or typed flight rows, labelled or not, with their predicted arrival delay in a new column.

        Each prediction depends on its own row alone, and not on its label; unknown airports get the last tier."""
        packed = typed_flights(rows.withColumn("_row", F.struct("*")), keep=["_row"])
        prepared = self.preparation.transform(packed, keep=["_row"])
        features = feature_array([c for c in FEATURES if c in prepared.columns])
        scored = self.tree.transform(with_vector(prepared.select("_row", features.alias("features"))))
        return scored.select("_row.*", F.col("prediction").alias(name))

    def save(self, path: str) -> None:
        """Write the model into the new folder ``path``."""
        fitted = self.preparation
        if fitted.by:
            raise ValueError("only a preparation fitted over all rows together can be stored")
        state = {"numeric": fitted.numeric, "categorical": fitted.categorical, "dropped_sparse": fitted.dropped_sparse,
                 "fills": fitted.fills, "cuts": fitted.splits[1:-1]}
        spark = fitted.dictionary.sparkSession
        fitted.dictionary.write.parquet(f"{path}/airports")
        self.tree.save(f"{path}/tree")
        # Written last: a folder that holds it is complete.
        spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1).write.text(f"{path}/preparation")

    @staticmethod
    def load(spark: SparkSession, path: str) -> DelayModel:
        """The model that ``save`` wrote."""
        state = json.loads(spark.read.text(f"{path}/preparation").first().value)
        splits = [float("-inf"), *state.pop("cuts"), float("inf")]
        dictionary = spark.read.parquet(f"{path}/airports")
        return DelayModel(FittedPreparation(**state, dictionary=dictionary, splits=splits), DecisionTreeRegressionModel.load(f"{path}/tree"))


def tune_delay_model(spark: SparkSession, folder: str) -> DelayModel:
    """The winning tree of ``modeling.tree_report`` with its preparation."""
    sets = flight_training_sets(spark, folder)
    tree = tune_report("tree", sets).model
    sets.release()
    return DelayModel(sets.fitted, tree)


def store_delay_model(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Tune the delay model, store it at ``path`` and load it again; per flight of the test side, what both copies predict.

    Flights without a readable arrival delay are predicted as well; their ``label`` is null."""
    path = path or scratch_path(spark, "delay-model")
    model = tune_delay_model(spark, folder)
    model.save(path)
    raw = read_table(spark, folder, "ontime_records")
    test = raw.where(split_side(ROW_KEY, SEED, TRAIN_PERCENT) == "test").withColumn("label", number_rule(F.col(LABEL)))
    both = DelayModel.load(spark, path).predict(model.predict(test, "fitted_prediction"), "stored_prediction")
    return both.select(*ROW_KEY, "label", "fitted_prediction", "stored_prediction")


def score_new_flights(spark: SparkSession, folder: str, out: str | None = None, model: str | None = None) -> DataFrame:
    """Predicted arrival delays of the drop folder's flights, written as Parquet.

    ``model`` is the folder of a stored model, which is used as it is; without one, the model is tuned first."""
    loaded = DelayModel.load(spark, model) if model else tune_delay_model(spark, folder)
    scored = loaded.predict(ingest_drop_folder(spark, folder)).select(*ROW_KEY, "prediction")
    return write_parquet(scored, out or scratch_path(spark, "predictions"))
