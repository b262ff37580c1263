"""Copies, revisions, row checks and raw-line parsing against brute force on rows built here."""

from pyspark.sql import functions as F

from tarmac.operators.deliveries import collapse_copies, latest_per_key, merge_latest
from tarmac.operators.validation import check_rows, date_checks, flag_checks, integer_text_checks
from tarmac.sources import lines as L


def test_collapse_copies_keeps_first_line_and_counts(spark):
    rows = [("f1", 2, "a", None), ("f1", 3, "a", None), ("f1", 4, "a", "x"), ("f2", 2, "a", None)]
    df = spark.createDataFrame(rows, "src_file string, line_no long, a string, b string")
    got = sorted(tuple(r) for r in collapse_copies(df, ["src_file"], ["a", "b"], "line_no").collect())
    assert got == [("f1", 2, "a", None, 2), ("f1", 4, "a", "x", 1), ("f2", 2, "a", None, 1)]


def test_latest_per_key_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = [(rnd.choice(["k1", "k2", None]), rnd.randint(0, 3), f"f{rnd.randint(0, 4)}", i, rnd.random())
            for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t int, f string, n long, v double")
    got = {(r.k,): (r.t, r.f, r.n, r.v) for r in latest_per_key(df, ["k"], ["t", "f", "n"]).collect()}
    want = {}
    for k, t, f, n, v in rows:
        if (k,) not in want or (t, f, n) > want[(k,)][:3]:
            want[(k,)] = (t, f, n, v)
    assert got == want


def test_merge_latest_is_idempotent(spark):
    cur = spark.createDataFrame([("k", 1, "old")], "k string, t int, v string")
    inc = spark.createDataFrame([("k", 2, "new"), ("j", 1, "j")], "k string, t int, v string")
    once = merge_latest(cur, inc, ["k"], ["t"])
    twice = merge_latest(once, inc, ["k"], ["t"])
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect()) \
        == [("j", 1, "j"), ("k", 2, "new")]


def test_row_checks(spark):
    # Made-up rows for the test: one clean, one with every kind of violation.
    rows = [("f", 2, "12", 2019, 1, 7, 1, 0), ("f", 3, "7.5", 2019, 2, 31, 1, 2),
            ("f", 4, "-5", 2019, 1, 7, 3, 1)]
    df = spark.createDataFrame(rows, "src_file string, line_no long, dt string, yr int, mo int, dy int, wd int, c int")
    checks = integer_text_checks(["dt"]) + date_checks("yr", "mo", "dy", "wd") + flag_checks(["c"])
    out = check_rows(df, checks, ["src_file", "line_no"])
    got = sorted(tuple(r) for r in out.violations.collect())
    assert got == [("f", 3, "c", "bad_flag", "2"), ("f", 3, "dt", "not_integer", "7.5"),
                   ("f", 3, "dy", "bad_date", "2019-2-31"), ("f", 4, "wd", "bad_weekday", "3")]
    assert [r.line_no for r in out.clean.collect()] == [2]


def test_split_fields_respects_quotes(spark):
    # Made-up lines for the test.
    df = spark.createDataFrame([('a,"b,c",d\r',), ("",), ("x,,y",)], "line string")
    got = [r[0] for r in df.select(L.split_fields(L.strip_cr(F.col("line")))).collect()]
    assert got == [["a", "b,c", "d"], [""], ["x", "", "y"]]


def test_delimiter_counts(spark):
    df = spark.createDataFrame([("f", 1, "a,b"), ("f", 2, "1,x"), ("f", 3, "2;y")],
                               "src_file string, line_no long, line string")
    got = {(r.delimiter, r.n_fields): r.n_lines for r in L.delimiter_counts(df, [",", ";"]).collect()}
    assert got == {(",", 2): 2, (",", 1): 1, (";", 1): 2, (";", 2): 1}


def test_name_matching(spark):
    names = ["a.csv.bz2", "n.txt", "sub/c.csv.bz2", "b.CSV.BZ2", "d.csv"]
    df = spark.createDataFrame([(n,) for n in names], "src_file string")
    got = [r.src_file for r in df.where(L.name_matches(F.col("src_file"))).collect()]
    assert got == ["a.csv.bz2"]


def test_parse_by_header_maps_by_name(spark):
    # Made-up file lines for the test: a reordered header, a short line, an empty
    # line, a long line, and a second file with the wrong delimiter.
    lines = [("f", 1, "b,a,c"), ("f", 2, "2,1,3"), ("f", 3, "5,4"), ("f", 4, ""), ("f", 5, "8,7,9,10"),
             ("g", 1, "a;b;c"), ("g", 2, "1;2;3")]
    df = spark.createDataFrame(lines, "src_file string, line_no long, line string")
    got = sorted(tuple(r) for r in L.parse_by_header(df, ["a", "b", "c"]).collect())
    assert got == [("f", 2, 3, "1", "2", "3"), ("f", 3, 2, "4", "5", None), ("f", 5, 4, "7", "8", "9")]
    bad = sorted((r.src_file, r.line_no, r.reason) for r in L.bad_lines(df, ["a", "b", "c"]).collect())
    assert bad == [("f", 3, "field_count"), ("f", 5, "field_count"), ("g", 2, "header")]


def test_repeated_lines_are_counted_by_digests(spark, scratch):
    """Whole lines are compared, but only short digests of them are grouped."""
    from tarmac.plans.deliveries import repeated_line_share
    from tarmac.plans.layout import FLIGHT_COLUMNS, INTEGER_COLUMNS

    # Made-up rows: a copy, and rows that differ in which of two columns is null or empty.
    changes = [{}, {}, {"Origin": None, "Dest": "A"}, {"Origin": "A", "Dest": None}, {"Origin": "", "Dest": "A"}]
    rows = [("f1" if i < 5 else "f2", i, *[({c: 1 if c in INTEGER_COLUMNS else "x" for c in FLIGHT_COLUMNS} | own)[c] for c in FLIGHT_COLUMNS])
            for i, own in enumerate([*changes, {}])]
    schema = "src_file string, line_no long, " + ", ".join(f"{c} {'int' if c in INTEGER_COLUMNS else 'string'}" for c in FLIGHT_COLUMNS)
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/ontime_records.parquet")
    found = repeated_line_share(spark, scratch)
    assert sorted(map(tuple, found.collect())) == [("f1", 5, 4, 0.2), ("f2", 1, 1, 0.0)]
    moved = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert moved and not any("TailNum" in line for line in moved)
