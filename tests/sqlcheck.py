"""Cross-check helpers: run reference SQL in DuckDB over the same Parquet
tables and compare with a Spark result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "route", "route_stop", "users", "vehicle", "trip", "ticket", "road_segment",
    "vehicle_telemetry", "vehicle_alerts", "sensor_reading", "road_congestion_ts", "door_status",
    "stop", "trip_run", "vehicle_track", "raw_document",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(tables_dir: str, sql: str):
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def _sort_key(row):
    return tuple(
        (0, "") if x is None else (1, f"{x:.4f}") if isinstance(x, float) else (2, str(x)) for x in row
    )


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of(df):
    return [tuple(_canon(v) for v in r) for r in df.collect()]


def assert_matches(df, tables_dir: str, sql: str):
    cols, expected = run_sql(tables_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = sorted(rows_of(df), key=_sort_key)
    want = sorted([tuple(_canon(v) for v in r) for r in expected], key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), f"{g} != {w}"


def assert_same_rows(df, other):
    """Two DataFrames hold the same rows (order ignored, floats to 1e-9)."""
    assert df.columns == other.columns
    got = sorted(rows_of(df), key=_sort_key)
    want = sorted(rows_of(other), key=_sort_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), f"{g} != {w}"
