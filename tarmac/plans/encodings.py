"""Encoding jobs: one-hot airports, airport embeddings, principal axes,
row ids and the assembled feature arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.features import (category_embeddings, feature_array, one_hot_positions,
                                       principal_axes, project, row_ids)
from tarmac.plans.layout import FEATURES, KEPT_CATEGORICAL, LABEL, ROW_KEY
from tarmac.plans.prepare import labelled_flights, prepare, prepared_columns
from tarmac.plans.sqltext import prepared_ctes, typed_select
from tarmac.sources.tables import read_table

RECORDS = "ontime_records"


def one_hot_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Origin and destination one-hot encoded (last category all zeros), as size and set position."""
    labelled = labelled_flights(read_table(spark, folder, RECORDS)).select(*ROW_KEY, *KEPT_CATEGORICAL)
    return one_hot_positions(labelled, KEPT_CATEGORICAL).select(
        *ROW_KEY, *[F.col(f"{c}_{part}").alias(f"{c.lower()}_{part}") for c in KEPT_CATEGORICAL for part in ("size", "position")])


ONE_HOT_AIRPORTS_SQL = f"""
WITH lab AS (SELECT * FROM ({typed_select()}) WHERE ArrDelay IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL),
o AS (SELECT Origin AS v, row_number() OVER (ORDER BY count(*) DESC, Origin) - 1 AS i, count(*) OVER () AS n FROM lab GROUP BY 1),
d AS (SELECT Dest AS v, row_number() OVER (ORDER BY count(*) DESC, Dest) - 1 AS i, count(*) OVER () AS n FROM lab GROUP BY 1)
SELECT l.src_file, l.line_no, CAST(o.n - 1 AS INTEGER) AS origin_size,
       CAST(CASE WHEN o.i < o.n - 1 THEN o.i END AS INTEGER) AS origin_position,
       CAST(d.n - 1 AS INTEGER) AS dest_size, CAST(CASE WHEN d.i < d.n - 1 THEN d.i END AS INTEGER) AS dest_position
FROM lab l JOIN o ON o.v = l.Origin JOIN d ON d.v = l.Dest"""


def category_embedding(spark: SparkSession, folder: str) -> DataFrame:
    """A five-dimensional Word2Vec embedding per airport value, learnt from
    labelled flights read as sentences of their categorical values."""
    labelled = labelled_flights(read_table(spark, folder, RECORDS))
    return category_embeddings(labelled, KEPT_CATEGORICAL, size=5, seed=7)


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 prepared features projected, uncentred, onto their first two principal axes."""
    prepared, _ = prepare(read_table(spark, folder, RECORDS))
    names = kept_features(prepared)
    axes = principal_axes(prepared, names, k=2)
    return prepared.select(*ROW_KEY, project(names, axes[0]).alias("pc1"), project(names, axes[1]).alias("pc2"))


def row_id(spark: SparkSession, folder: str) -> DataFrame:
    """A unique 64-bit id for every raw row."""
    return row_ids(read_table(spark, folder, RECORDS).select(*ROW_KEY))


def kept_features(prepared: DataFrame) -> list[str]:
    """The feature columns that the preparation kept, in table order."""
    return [c for c in FEATURES if c in prepared.columns]


def assemble(prepared: DataFrame, features=None, key=ROW_KEY) -> DataFrame:
    """Prepared rows as their key, ``features`` (array<double>) and ``label``; all kept features by default."""
    features = features or kept_features(prepared)
    return prepared.select(*key, feature_array(features).alias("features"),
                           F.col(LABEL).alias("label"))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 prepared features packed, in table order, beside the arrival-delay label."""
    prepared, _ = prepare(read_table(spark, folder, RECORDS))
    return assemble(prepared)


ASSEMBLE_FEATURES_SQL = ("WITH " + prepared_ctes() + "\nSELECT src_file, line_no, ["
                         + ", ".join(f'CAST("{c}" AS DOUBLE)' for c in FEATURES)
                         + "] AS features, ArrDelay AS label FROM prepared")


def feature_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Position, 'feature <i>' label and column name of every assembled feature."""
    names = [c for c in prepared_columns(labelled_flights(read_table(spark, folder, RECORDS))) if c != LABEL]
    rows = [(i, f"feature {i}", n) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "position int, feature_label string, feature_name string")


FEATURE_POSITIONS_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, 'feature {i}' AS feature_label, '{n}' AS feature_name"
    for i, n in enumerate(FEATURES))
