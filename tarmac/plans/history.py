"""Features that a flight could have known at take-off: what happened before it at its airport and to its aircraft."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.numbers import null_sentinel, number_rule
from tarmac.operators.deliveries import latest_per_key
from tarmac.operators.history import last_before, seen_before
from tarmac.plans.deliveries import APPLY_REVISED_DELIVERIES_SQL, PRECEDENCE
from tarmac.plans.layout import FLIGHT_IDENTITY, ROW_KEY
from tarmac.plans.sqltext import num
from tarmac.sources.tables import read_table

RECORDS = "ontime_records"

#: What stands in TailNum where the aircraft isn't known, besides null.
NO_AIRCRAFT = ["NA", "0"]

#: Minutes of a month: the stretches in which an aircraft's flights are searched.
MONTH = 31 * 24 * 60


def current_flights(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Each flight once, as its latest delivery has it: what names it and its row, and ``columns``."""
    raw = read_table(spark, folder, RECORDS).select(*FLIGHT_IDENTITY, *PRECEDENCE, *columns)
    return latest_per_key(raw, FLIGHT_IDENTITY, PRECEDENCE)


def scheduled_minute() -> Column:
    """Scheduled departure in minutes after midnight."""
    return F.expr("CRSDepTime div 100 * 60 + CRSDepTime % 100")


def origin_delays_so_far(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight: how many flights had left its airport before it that day, and their mean departure delay.

    Flights leaving in the same minute don't count for each other.  A flight without a readable delay or a known airport has nulls."""
    flights = current_flights(spark, folder, ["DepDelay"]).withColumn("delay", number_rule(F.col("DepDelay")))
    flights = flights.select(*ROW_KEY, null_sentinel(F.col("Origin")).alias("Origin"), "Year", "Month", "DayofMonth", "delay",
                             (scheduled_minute() + F.col("delay")).alias("left_at"))
    seen = seen_before(flights, ["Origin", "Year", "Month", "DayofMonth"], "left_at", "delay", "departures_before", "mean_delay_before")
    return seen.select(*ROW_KEY, "departures_before", "mean_delay_before")


ORIGIN_DELAYS_SO_FAR_SQL = f"""
WITH f AS (SELECT *, {num('DepDelay')} AS d, CRSDepTime // 100 * 60 + CRSDepTime % 100 + {num('DepDelay')} AS t FROM ({APPLY_REVISED_DELIVERIES_SQL})),
k AS (SELECT * FROM f WHERE d IS NOT NULL AND Origin <> 'NA'),
s AS (SELECT src_file, line_no, count(*) OVER w AS n, avg(d) OVER w AS m FROM k
      WINDOW w AS (PARTITION BY Origin, Year, Month, DayofMonth ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT src_file, line_no, s.n AS departures_before, s.m AS mean_delay_before FROM f LEFT JOIN s USING (src_file, line_no)"""


def inbound_aircraft_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight: the one on which its aircraft last landed before it left, that flight's arrival delay, and the minutes on the ground.

    All clocks count as one time zone.  Flights of unknown aircraft, with an impossible date or without a readable time find nothing."""
    flights = current_flights(spark, folder, ["TailNum", "DepDelay", "ArrDelay", "CRSElapsedTime"])
    date = F.try_to_date(F.format_string("%04d-%02d-%02d", "Year", "Month", "DayofMonth"), "yyyy-MM-dd")
    scheduled = F.unix_date(date).cast("long") * 1440 + scheduled_minute()
    arrival_delay = number_rule(F.col("ArrDelay"))
    flights = flights.select(
        *ROW_KEY, F.when(~F.col("TailNum").isin(NO_AIRCRAFT), F.col("TailNum")).alias("tail"), arrival_delay.alias("arrival_delay"),
        (scheduled + number_rule(F.col("DepDelay"))).alias("left_at"),
        (scheduled + number_rule(F.col("CRSElapsedTime")) + arrival_delay).alias("landed_at"))
    found = last_before(flights, "tail", "left_at", "landed_at", ROW_KEY, ["arrival_delay"], MONTH)
    return found.select(*ROW_KEY, F.col("last.src_file").alias("inbound_file"), F.col("last.line_no").alias("inbound_line"),
                        F.col("last.arrival_delay").alias("inbound_delay"), (F.col("left_at") - F.col("last.landed_at")).alias("ground_minutes"))


_SCHEDULED_SQL = """datediff('day', DATE '1970-01-01', CAST(try_strptime(printf('%04d-%02d-%02d', Year, Month, DayofMonth), '%Y-%m-%d') AS DATE)) * 1440
      + CRSDepTime // 100 * 60 + CRSDepTime % 100"""

INBOUND_AIRCRAFT_DELAY_SQL = f"""
WITH f AS (SELECT src_file, line_no, CASE WHEN TailNum NOT IN ('NA', '0') THEN TailNum END AS tail, {num('ArrDelay')} AS a,
             {_SCHEDULED_SQL} + {num('DepDelay')} AS l, {_SCHEDULED_SQL} + {num('CRSElapsedTime')} + {num('ArrDelay')} AS g
      FROM ({APPLY_REVISED_DELIVERIES_SQL})),
b AS (SELECT x.src_file, x.line_no, max(ROW(y.g, y.src_file, y.line_no, y.a)) AS best
      FROM f x JOIN f y ON x.tail = y.tail AND y.g <= x.l AND (x.src_file, x.line_no) <> (y.src_file, y.line_no) GROUP BY 1, 2)
SELECT src_file, line_no, best[2] AS inbound_file, best[3] AS inbound_line, best[4] AS inbound_delay, CAST(l - best[1] AS BIGINT) AS ground_minutes
FROM f LEFT JOIN b USING (src_file, line_no)"""
