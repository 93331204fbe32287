"""Jobs without expected-result SQL, checked against brute-force versions over the test tables."""

from __future__ import annotations

import glob
import json
import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from marketlake.operators import equity as eq
from marketlake.plans import equity, minute_bars, ticks
from marketlake.sources.feed import fetch_feed
from marketlake.sources.tables import read_table
from marketlake.sources.upserts import CuratedTable
from marketlake.workspace import shared_dir
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

BAR_FIELDS = ["Name", "Symbol", "Date", "Open", "High", "Low", "Close", "Volume", "Market Cap"]
NUM = {"Open", "High", "Low", "Close", "Volume", "Market Cap"}


def _table(table_dir, name) -> pd.DataFrame:
    return pq.read_table(f"{table_dir}/{name}.parquet").to_pandas()


def _py_bar(obj):
    """One JSON element read the way the bar schema reads it."""
    if obj is None:
        return None
    out = {}
    for f in BAR_FIELDS:
        v = obj.get(f)
        if f in NUM:
            out[f] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        else:
            out[f] = v if isinstance(v, str) or v is None else json.dumps(v)
    return out


def _py_bars(raw: bytes):
    """A message value as a bar array, or None where it parses to no array of bars."""
    try:
        v = json.loads(raw.decode("utf-8", errors="replace"))
    except ValueError:
        return None
    if isinstance(v, dict):
        return [_py_bar(v)]
    if not isinstance(v, list):
        return None
    bars = [_py_bar(e) for e in v if e is None or isinstance(e, dict)]
    return bars if bars or not v else None


@pytest.fixture(params=["sf001", "odd_dir"])
def table_dir(request):
    return request.getfixturevalue(request.param)


def test_ewma_matches_recursion(spark, table_dir):
    got = {(r.company, r.date): r.ewma for r in equity.ewma_close(spark, table_dir, 0.1).collect()}
    clean = eq.clean_bars(equity.typed_bars(spark, table_dir)).toPandas().sort_values(["company", "date"])
    assert len(got) == len(clean)
    for company, g in clean.groupby("company", sort=False):
        e = None
        for d, c in zip(g["date"], g["close"]):
            e = c if e is None else 0.1 * c + 0.9 * e
            assert math.isclose(got[(company, d)], e, rel_tol=1e-12)


def test_approx_distinct_within_five_percent(spark, table_dir):
    t = _table(table_dir, "ticks")
    exact = t.groupby("trade_date")["ticker"].nunique()
    got = {r.trade_date: r.distinct_tickers for r in ticks.approx_distinct_tickers_daily(spark, table_dir).collect()}
    assert len(got) == len(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_approx_quantiles_rank_bound(spark, table_dir):
    t = _table(table_dir, "ticks").drop_duplicates()
    t = t[t["volume"].notna()]
    got = {r.ticker: r for r in ticks.approx_trade_size_quantiles(spark, table_dir).collect()}
    for ticker, g in t.groupby("ticker"):
        vols = np.sort(g["volume"].to_numpy())
        n = len(vols)
        r = got[ticker]
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.95, r.p95)]:
            target = math.ceil(q * n)
            positions = np.nonzero(vols == v)[0] + 1
            assert len(positions) > 0
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_sample_size_and_rows(spark, sf001):
    t = _table(sf001, "ticks")
    n = t["seq"].nunique()
    s = ticks.sample_ticks(spark, sf001, 0.01, seed=11)
    rows = s.collect()
    assert abs(len(rows) - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert len({r.seq for r in rows}) == len(rows)
    again = ticks.sample_ticks(spark, sf001, 0.01, seed=11)
    assert sorted(r.seq for r in again.collect()) == sorted(r.seq for r in rows)


def _py_feed_day(d):
    import re

    if not isinstance(d, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}", d):
        return None
    try:
        pd.Timestamp(d[:10])
    except ValueError:
        return None
    return d[:10]


def test_curated_table_merge_is_order_free_and_idempotent(spark, sf001, scratch):
    bars = read_table(spark, sf001, "minute_bars")
    parts = bars.randomSplit([0.3, 0.3, 0.4], seed=5)
    a = CuratedTable(spark, f"{scratch}/a")
    for p in parts:
        a.merge(p)
    a.merge(parts[1])
    b = CuratedTable(spark, f"{scratch}/b")
    for p in reversed(parts):
        b.merge(p)
    assert not glob.glob(f"{shared_dir(spark)}/merged-*")
    want = rows_of_spark(minute_bars.curated_minute_bars(spark, sf001))
    cols = bars.columns
    assert_same_rows(rows_of_spark(a.read().select(*cols)), want)
    assert_same_rows(rows_of_spark(b.read().select(*cols)), want)
    con = duck(sf001)
    from marketlake.plans.oracles import oracle

    assert_same_rows(want, rows_of_duck(con, oracle("curated_minute_bars")))


def test_split_fails_when_target_exists(spark, sf001, scratch):
    target = f"{scratch}/split"
    equity.split_bars_by_company(spark, sf001, target)
    with pytest.raises(Exception):
        equity.split_bars_by_company(spark, sf001, target)


def test_fetch_feed_over_file_urls(spark, scratch):
    os.makedirs(f"{scratch}/feed", exist_ok=True)
    with open(f"{scratch}/feed/Alpha", "w") as fh:
        fh.write('[{"Name": "Alpha"}]')
    with open(f"{scratch}/feed/Alpha1", "w") as fh:
        fh.write("[]")
    reqs = spark.createDataFrame(
        [("Alpha", None, f"file://{scratch}/feed/Alpha"), ("Alpha", 1, f"file://{scratch}/feed/Alpha1"), ("Beta", None, f"file://{scratch}/feed/Beta")],
        "coin string, slice int, url string",
    )
    got = {(r.coin, r.slice): (r.status, r.body) for r in fetch_feed(reqs).collect()}
    assert got[("Alpha", None)] == (200, '[{"Name": "Alpha"}]')
    assert got[("Alpha", 1)] == (200, "[]")
    assert got[("Beta", None)][0] == 404


def test_first_tick_stream_drops_a_key_repeated_in_a_later_batch(spark, scratch):
    import datetime as dt

    from marketlake import schemas
    from marketlake.streaming import ticks as st

    day = dt.date(2023, 12, 1)

    def tick(seq, ticker, time, received):
        return (seq, ticker, day, time, "Buy Up", "SHEEP", 100, 1.0, 1, 0.0, received)

    r0 = dt.datetime(2023, 12, 1, 3, 0, 30, tzinfo=dt.timezone.utc)
    batches = [
        [tick(1, "AAA", "10:00:10", r0), tick(2, "BBB", "10:00:20", r0)],
        [tick(3, "AAA", "10:00:40", r0 + dt.timedelta(seconds=30)), tick(4, "AAA", "10:01:05", r0 + dt.timedelta(seconds=40))],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.TICK).coalesce(1).write.parquet(f"{scratch}/in/b={i}")
    q = st.write_stream(st.first_per_minute_stream(st.tick_file_stream(spark, f"{scratch}/in")), f"{scratch}/out", f"{scratch}/ck")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    got = sorted((r.ticker, r.minute_ts.minute, r.seq) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [("AAA", 0, 1), ("AAA", 1, 4), ("BBB", 0, 2)]
