"""Fragments for the reference SQL kept beside the jobs.

The reference SQL states, in DuckDB's dialect over the flight tables
registered as views, what several jobs return; the tests compare each job
with it.  These helpers spell the shared rules once.
"""

from __future__ import annotations

from tarmac.plans.layout import KEPT_NUMERIC

_DECIMAL = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def num(col: str) -> str:
    """The number rule: null/`NA`/junk -> NULL, else the trimmed decimal truncated to int."""
    t = f"trim(CAST(\"{col}\" AS VARCHAR))"
    d = f"TRY_CAST({t} AS DOUBLE)"
    return (f"(CASE WHEN \"{col}\" IS NULL OR CAST(\"{col}\" AS VARCHAR) = 'NA' "
            f"OR NOT regexp_full_match({t}, '{_DECIMAL}') THEN NULL "
            f"WHEN {d} > -2147483649 AND {d} < 2147483648 THEN CAST(trunc({d}) AS INTEGER) END)")


def na_null(col: str) -> str:
    return f"(CASE WHEN \"{col}\" = 'NA' THEN NULL ELSE \"{col}\" END)"


def typed_select(table: str = "ontime_records") -> str:
    cols = ", ".join(f"{num(c)} AS \"{c}\"" for c in KEPT_NUMERIC)
    return (f"SELECT src_file, line_no, {cols}, {na_null('Origin')} AS Origin, "
            f"{na_null('Dest')} AS Dest FROM {table}")


def tier(rank: str) -> str:
    return f"(CASE WHEN {rank} < 10 THEN CAST(0 AS DOUBLE) WHEN {rank} < 20 THEN CAST(1 AS DOUBLE) ELSE CAST(2 AS DOUBLE) END)"


def prepared_ctes(table: str = "ontime_records", per_file: bool = False) -> str:
    """CTEs ending in ``prepared``: the labelled, imputed, tiered flight rows;
    with ``per_file`` every statistic is taken within the row's own file."""
    feats = [c for c in KEPT_NUMERIC if c != "ArrDelay"]
    means = ", ".join(f"CAST(trunc(avg(\"{c}\")) AS INTEGER) AS \"{c}\"" for c in feats)
    if per_file:
        g, pb, on = "src_file, ", "PARTITION BY src_file ", "o.src_file = l.src_file AND "
        mjoin = "JOIN means m ON m.src_file = l.src_file"
    else:
        g, pb, on, mjoin = "", "", "", "CROSS JOIN means m"
    don = on.replace("o.", "d.")
    filled = ", ".join(
        f"CAST(coalesce(l.\"{c}\", m.\"{c}\") AS INTEGER) AS \"{c}\"" if c != "ArrDelay"
        else "l.\"ArrDelay\"" for c in KEPT_NUMERIC)
    return f"""
typed AS ({typed_select(table)}),
lab AS (SELECT * FROM typed WHERE "ArrDelay" IS NOT NULL),
means AS (SELECT {g}{means} FROM lab {"GROUP BY src_file" if per_file else ""}),
ocount AS (SELECT {g}coalesce(Origin, '0') AS v, count(*) AS n FROM lab GROUP BY ALL),
orank AS (SELECT {g}v, row_number() OVER ({pb}ORDER BY n DESC, v ASC) - 1 AS r FROM ocount),
dcount AS (SELECT {g}coalesce(Dest, '0') AS v, count(*) AS n FROM lab GROUP BY ALL),
drank AS (SELECT {g}v, row_number() OVER ({pb}ORDER BY n DESC, v ASC) - 1 AS r FROM dcount),
prepared AS (
  SELECT l.src_file, l.line_no, {filled},
         {tier('o.r')} AS Origin_cat, {tier('d.r')} AS Dest_cat
  FROM lab l {mjoin}
  JOIN orank o ON {on}o.v = coalesce(l.Origin, '0')
  JOIN drank d ON {don}d.v = coalesce(l.Dest, '0'))"""
