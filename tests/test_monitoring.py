"""Drift between tables, files that stand out, and audit trails of revised rows, against plain Python."""

import random
from fractions import Fraction
from statistics import median

import pytest

from tarmac.operators.deliveries import latest_per_key, version_changes
from tarmac.operators.drift import column_drift
from tarmac.operators.profiling import share_outliers


def shares(values, up_to):
    return Fraction(sum(v <= up_to for v in values), len(values))


def test_drift_equals_brute_force(spark):
    pick = random.Random(2)
    far = lambda: pick.choice([None, pick.randrange(-3, 4), pick.randrange(-2**31, 2**31), 65535, 65536, -65536, -1])
    tables = [[(far(), None if side else 5, 1, pick.choice("abc") + "x" * side * (i % 2)) for i in range(150 + 70 * side)] for side in (0, 1)]
    schema = "spread int, gone int, same int, code string"
    known, new = [spark.createDataFrame(t, schema) for t in tables]
    found = {r.column_name: r for r in column_drift(known, new, ["spread", "gone", "same"], ["code"]).collect()}
    a, b = [[r[0] for r in t if r[0] is not None] for t in tables]
    assert found["spread"].distance == pytest.approx(float(max(abs(shares(a, x) - shares(b, x)) for x in {*a, *b})))
    assert (found["spread"].n_known, found["spread"].missing_new) == (len(a), 220 - len(b))
    assert found["same"].distance == 0 and found["gone"].distance is None
    a, b = [[r[3] for r in t] for t in tables]
    assert found["code"].distance == pytest.approx(sum(abs(a.count(v) / 150 - b.count(v) / 220) for v in {*a, *b}) / 2)


def test_equal_shares_of_other_sizes_are_no_drift(spark):
    rows = [(i % 7, "ab"[i % 7 > 2]) for i in range(7)]
    known, new = spark.createDataFrame(rows, "n int, c string"), spark.createDataFrame(rows * 3, "n int, c string")
    assert [r.distance for r in column_drift(known, new, ["n"], ["c"]).collect()] == [0, 0]
    empty = column_drift(known, new.limit(0), ["n"], ["c"]).collect()
    assert [(r.distance, r.n_known, r.n_new, r.missing_new) for r in empty] == [(None, 7, 0, 0)] * 2


@pytest.mark.parametrize("factor", [2, 1.1, 3.5])
@pytest.mark.parametrize("files", [1, 2, 7, 8])
def test_outliers_equal_exact_fractions(spark, factor, files):
    pick = random.Random(files)
    rows = [(f"f{i}", f"c{c}", pick.randrange(0, 8) * (c > 1), pick.choice([10, 20, 30, 70])) for i in range(files) for c in range(30)]
    want = set()
    for c in {r[1] for r in rows}:
        middle = median(Fraction(r[2], r[3]) for r in rows if r[1] == c)
        limit = Fraction(str(factor))
        want |= {r[:2] for r in rows if r[1] == c and not middle / limit <= Fraction(r[2], r[3]) <= middle * limit}
    found = share_outliers(spark.createDataFrame(rows, "file string, name string, part long, whole long"), "part", "whole", ["name"], factor)
    assert {(r.file, r.name) for r in found.collect()} == want


def test_shares_at_a_limit_are_no_outliers(spark):
    """3/10 is exactly three times the median 1/10, though 3 * 0.1 is not 0.3 in floating point."""
    rows = [("a", 1, 10), ("b", 1, 10), ("c", 3, 10), ("d", 1, 30), ("e", 4, 10)]
    found = share_outliers(spark.createDataFrame(rows, "file string, part long, whole long").selectExpr("*", "1 as one"), "part", "whole", ["one"], 3)
    assert [r.file for r in found.collect()] == ["e"]


def test_changes_lead_from_first_to_latest_version(spark):
    pick = random.Random(6)
    rows = [(pick.choice(["k1", "k2", None]), f"f{f}", f % 3, line, pick.choice(["NA", "", None, "x"]), pick.choice([None, 1, 2]))
            for f in range(6) for line in range(5)]
    table = spark.createDataFrame(rows, "k string, file string, landed int, line long, a string, b int")
    changes = {}
    for r in version_changes(table, ["k"], "file", "landed", "line", ["a", "b"]).collect():
        changes.setdefault((r.file, r.line), []).append(r)
    latest = {r.k: (r.file, r.a, r.b) for r in latest_per_key(table, ["k"], ["landed", "file", "line"]).collect()}
    for k in latest:
        versions = {}
        for row in sorted((r for r in rows if r[0] == k), key=lambda r: r[3]):
            versions[row[2], row[1]] = row
        ordered = [versions[v] for v in sorted(versions)]
        now = {"a": ordered[0][4], "b": ordered[0][5]}
        for old, new in zip(ordered, ordered[1:]):
            for c in changes.pop((new[1], new[3]), []):
                assert c.old_file == old[1] and c.old_value == (None if now[c.column_name] is None else str(now[c.column_name]))
                now[c.column_name] = c.new_value if c.column_name == "a" or c.new_value is None else int(c.new_value)
            assert (now["a"], now["b"]) == new[4:]
        assert latest[k] == (ordered[-1][1], now["a"], now["b"])
    assert changes == {}
