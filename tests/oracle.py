"""Compare a Spark DataFrame with DuckDB reference SQL over the same Parquet tables."""

import glob
import math
import os

import duckdb


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-7)
    return a == b


def assert_same(df, folder, sql, digits=4):
    """Same multiset of rows; floats equal to a relative 1e-7."""
    spark_cols = df.columns
    got = [tuple(_norm(r[c], 12) for c in spark_cols) for r in df.collect()]
    cols, rows = duck_rows(folder, sql)
    idx = [cols.index(c) for c in spark_cols]
    want = [tuple(_norm(r[i], 12) for i in idx) for r in rows]
    sort_key = lambda row: _key(tuple(_norm(x, digits) for x in row))
    got.sort(key=sort_key)
    want.sort(key=sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"{g} != {w}"
