"""Compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("races", "results", "lap_times", "drivers", "constructors", "race_requests")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_equal(got, want, rel=1e-6):
    """True when two row lists hold the same multiset, floats compared loosely."""
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    w = sorted((tuple(_norm(x) for x in r) for r in want), key=_key)
    for a, b in zip(g, w):
        if len(a) != len(b):
            return False, f"widths differ: {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or isinstance(x, str) or isinstance(y, str):
                    if x != y:
                        return False, f"{a} != {b}"
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=1e-6):
                    return False, f"{a} != {b}"
            elif x != y:
                return False, f"{a} != {b}"
    return True, ""


def assert_matches(df, sql: str, tables_dir: str):
    got = [tuple(r) for r in df.collect()]
    want = duck(tables_dir).execute(sql).fetchall()
    ok, msg = rows_equal(got, want)
    assert ok, msg
