"""Steps of the jobs that ordinary delivery files do not exercise."""

import pytest
from pyspark.sql import functions as F

from tarmac.functions.numbers import number_rule
from tarmac.plans import encodings, modeling, preparation, profiling
from tarmac.sources.tables import read_table, table_path


def copy_with(spark, small, scratch, change):
    """The current flight table, changed, in a folder of its own."""
    change(read_table(spark, small, "ontime_records")).write.parquet(table_path(scratch, "ontime_records"))
    return scratch


def test_jobs_follow_a_sparse_drop(spark, small, scratch):
    folder = copy_with(spark, small, scratch, lambda df: df.withColumn("TaxiOut", F.when(F.col("line_no") % 10 == 0, F.col("TaxiOut")).otherwise("NA")))
    assert {len(r.features) for r in encodings.assemble_features(spark, folder).limit(20).collect()} == {12}
    assert encodings.pca_projection(spark, folder).columns == ["src_file", "line_no", "pc1", "pc2"]
    assert "TaxiOut" not in {r.column_name for r in profiling.label_correlation(spark, folder).collect()}
    assert encodings.feature_positions(spark, folder).count() == 12


def test_imputation_leaves_no_gap(spark, small):
    labelled = preparation.labelled_flights(read_table(spark, small, "ontime_records"))
    filled = preparation.imputed(labelled, preparation.column_stats(labelled, preparation.IMPUTED_NUMERIC))
    assert labelled.where("Origin is null").count() == filled.where("Origin = '0'").count() > 0
    assert all(r.nulls_after == 0 for r in preparation.impute_mean(spark, small).collect())


def test_no_model_choice_ends_the_run(spark, small):
    assert modeling.run_delay_application(spark, small).count() == 0


def test_numbers_with_a_final_newline_are_junk(spark):
    rows = spark.createDataFrame([("12\n",), ("12",), ("-7.9",), ("1e10",), ("NA",), (None,)], "x string")
    assert [r[0] for r in rows.select(number_rule(F.col("x"))).collect()] == [None, 12, -7, None, None, None]
