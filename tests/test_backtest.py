"""Backtests look at the past only."""

import pytest
from pyspark.sql import functions as F

from tarmac.operators.features import frequency_dictionary, frequency_ranks_so_far
from tarmac.plans.prepare import labelled_flights
from tarmac.sources.tables import read_table


@pytest.fixture(scope="module")
def flights(spark, small):
    """Half a year, its months as they are, with one airport only in the last."""
    rows = labelled_flights(read_table(spark, small, "ontime_records"), keep=[]).where("Year = 2018 and Month <= 5")
    return rows.withColumn("Origin", F.when(F.col("Month") == 5, "new").otherwise(F.col("Origin"))).cache()


def test_ranks_so_far_equal_those_of_the_past(flights):
    periods = [1, 2, 3, 4, 5]
    found = frequency_ranks_so_far(flights, ["Origin", "Dest"], "Month", periods, 20, "0").cache()
    assert found.where("Month = 1").count() == 0
    for month in (2, 5):
        want = frequency_dictionary(flights.where(F.col("Month") < month), ["Origin", "Dest"], fill="0").where("rank < 20")
        columns = ["column_name", "value", "n_rows", "rank"]
        assert sorted(found.where(F.col("Month") == month).select(columns).collect()) == sorted(want.select(columns).collect())
