"""Whether new flights still look like those that the delay model was built on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.drift import column_drift
from tarmac.plans.drop_folder import GOOD_ROWS_SQL, good_rows
from tarmac.plans.layout import KEPT_CATEGORICAL, KEPT_NUMERIC
from tarmac.plans.prepare import typed_flights
from tarmac.plans.sqltext import typed_select
from tarmac.sources.tables import read_table


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the drop folder's flights differ from the flight records, per column of the delay model.

    All rows count, labelled or not.  See ``column_drift`` for the distance."""
    known = typed_flights(read_table(spark, folder, "ontime_records"))
    return column_drift(known, typed_flights(good_rows(spark, folder)), KEPT_NUMERIC, KEPT_CATEGORICAL)


def _long_sql(table: str, side: int) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, {side} AS side, CAST({c} AS VARCHAR) AS v, "
                              f"{f'{c}' if c in KEPT_NUMERIC else 'NULL'} AS x FROM {table}" for c in KEPT_NUMERIC + KEPT_CATEGORICAL)


FEATURE_DRIFT_SQL = f"""
WITH known AS ({typed_select()}), new AS ({typed_select(f'({GOOD_ROWS_SQL})')}),
l AS ({_long_sql('known', 0)} UNION ALL {_long_sql('new', 1)}),
t AS (SELECT column_name, count(v) FILTER (side = 0) AS n_known, count(v) FILTER (side = 1) AS n_new,
             count(*) FILTER (side = 0 AND v IS NULL) AS missing_known, count(*) FILTER (side = 1 AND v IS NULL) AS missing_new FROM l GROUP BY 1),
c AS (SELECT column_name, v, x, count(*) FILTER (side = 0) / n_known AS a, count(*) FILTER (side = 1) / n_new AS b
      FROM l JOIN t USING (column_name) WHERE v IS NOT NULL GROUP BY 1, 2, 3, n_known, n_new),
r AS (SELECT column_name, abs(a - b) AS apart, abs(sum(a) OVER w - sum(b) OVER w) AS gap, x FROM c WINDOW w AS (PARTITION BY column_name ORDER BY x)),
d AS (SELECT column_name, CASE WHEN column_name IN ('Origin', 'Dest') THEN sum(apart) / 2 ELSE max(gap) END AS distance FROM r GROUP BY 1)
SELECT t.*, CASE WHEN n_known > 0 AND n_new > 0 THEN distance END AS distance FROM t LEFT JOIN d USING (column_name)"""
