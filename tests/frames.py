"""Helpers to compare Spark results with DuckDB results or with plain Python."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np

TABLES = ("ratings", "films", "viewers", "genres", "occupations",
          "rating_lines", "film_lines", "viewer_lines")


def duck(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _sort_key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else x)) for x in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, tol=1e-9):
    actual = sorted((tuple(_norm(x) for x in r) for r in actual), key=_sort_key)
    expected = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e), (a, e)
        assert all(_close(x, y, tol) for x, y in zip(a, e)), f"row {a} != {e}"


def assert_matches_sql(df, sql, data_dir, tol=1e-9):
    cols, expected = duck(sql, data_dir)
    assert df.columns == cols, (df.columns, cols)
    assert_same_rows(spark_rows(df), expected, tol)
