"""Features from earlier rows equal a search over all of them."""

import random

import pytest

from tarmac.operators.history import last_before, seen_before


def test_seen_before_equals_brute_force(spark):
    pick = random.Random(4)
    rows = [(i, pick.choice(["hub", "hub", "hub", "a", None]), pick.choice([pick.randrange(-5, 40), None]), pick.choice([pick.randrange(-9, 90), None]))
            for i in range(600)]
    found = seen_before(spark.createDataFrame(rows, "id int, place string, at int, late int").repartition(7), ["place"], "at", "late", "n", "mean")
    for r in found.collect():
        if None in (r.place, r.at, r.late):
            assert (r.n, r.mean) == (None, None)
            continue
        earlier = [late for _, place, at, late in rows if place == r.place and None not in (at, late) and at < r.at]
        assert r.n == len(earlier) and r.mean == (pytest.approx(sum(earlier) / len(earlier)) if earlier else None)
    assert found.count() == len(rows)


def brute_force_last(rows, asking):
    i, by, asked, _, _ = asking
    before = [(happened, other, value) for other, b, _, happened, value in rows
              if b == by is not None and None not in (asked, happened) and happened <= asked and other != i]
    return max(before, default=None)


@pytest.mark.parametrize("period", [1, 10, 1000])
@pytest.mark.parametrize("seed", range(3))
def test_last_before_equals_brute_force(spark, period, seed):
    """Rows that happen before they ask, long gaps, ties and missing times, in periods short and long."""
    pick = random.Random(seed)
    time = lambda: pick.choice([None, *[pick.randrange(-40, 60) for _ in range(8)]])
    rows = [(i, pick.choice(["x", "x", "y", "z", None]), time(), time(), pick.randrange(9)) for i in range(90)]
    rows += [(100, "alone", 5, 5, 1), (101, "pair", 50, -50, 1), (102, "pair", -60, -51, 2)]
    table = spark.createDataFrame(rows, "id int, tail string, left int, landed int, delay int")
    found = {r.id: r.last and tuple(r.last) for r in last_before(table, "tail", "left", "landed", ["id"], ["delay"], period).collect()}
    assert found == {row[0]: brute_force_last(rows, row) for row in rows}


def test_flights_after_midnight_and_ties(spark, scratch):
    """Flights made up for the test: A leaves its airport at 23:50, B the next day at 0:10 by its delay, C and D together."""
    from tarmac.plans.history import origin_delays_so_far
    from tarmac.plans.layout import FLIGHT_COLUMNS, INTEGER_COLUMNS

    base = dict.fromkeys(FLIGHT_COLUMNS, 1) | {"UniqueCarrier": "AA", "Origin": "XAA", "Dest": "XBB"}
    flights = [(2350, "0", "XAA"), (2340, "30", "XAA"), (600, "-5", "XAA"), (550, "5", "XAA"), (10, "-20", "XAA"), (1200, "NA", "XAA"), (1200, "1", "NA"), (1200, "1", "xaa")]
    rows = [("f", i, "2018-01-01", *[(base | {"CRSDepTime": t, "DepDelay": d, "Origin": o, "FlightNum": i})[c] for c in FLIGHT_COLUMNS])
            for i, (t, d, o) in enumerate(flights)]
    rows = [tuple(str(v) if j >= 3 and FLIGHT_COLUMNS[j - 3] not in INTEGER_COLUMNS else v for j, v in enumerate(r)) for r in rows]
    schema = "src_file string, line_no long, loaded_at string, " + ", ".join(f"{c} {'int' if c in INTEGER_COLUMNS else 'string'}" for c in FLIGHT_COLUMNS)
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/ontime_records.parquet")
    found = {r.line_no: (r.departures_before, r.mean_delay_before) for r in origin_delays_so_far(spark, scratch).collect()}
    assert found == {4: (0, None), 2: (1, -20), 3: (1, -20), 0: (3, pytest.approx(-20 / 3)), 1: (4, -5), 5: (None, None), 6: (None, None), 7: (0, None)}
