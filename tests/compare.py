"""Comparing Spark results with DuckDB results as multisets of rows, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["instruments", "feed_responses", "topic_messages", "equity_bars_raw", "ticks", "minute_bars"]


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.6g}")
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    return (3, repr(v))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [_norm(tuple(r)) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [_norm(tuple(r)) for r in con.execute(sql).fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Multiset equality of rows with floats compared within tolerance."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    gs = sorted(got, key=lambda r: tuple(_key(x) for x in r))
    ws = sorted(want, key=lambda r: tuple(_key(x) for x in r))
    for g, w in zip(gs, ws):
        assert _close(g, w, rel, abs_), f"row differs:\n spark  {g}\n duckdb {w}"
