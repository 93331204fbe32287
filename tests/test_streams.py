"""Tick streams on small feeds made up for the tests: future-dated ticks, silences, and bars against ticks."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake.schemas import MINUTE_BAR, TICK
from marketlake.streaming import monitors
from marketlake.streaming import ticks as st

UTC_OFFSET = dt.timedelta(hours=7)


def at(day: int, time: str) -> dt.datetime:
    """Exchange time as an instant."""
    return dt.datetime.fromisoformat(f"2024-01-{day:02d}T{time}+00:00") - UTC_OFFSET


def tick(seq, ticker, day, time, received=None, volume=1):
    """A tick received a second after it traded, unless said otherwise."""
    received = received or at(day, time) + dt.timedelta(seconds=1)
    values = dict(seq=seq, ticker=ticker, trade_date=dt.date(2024, 1, day), time=time, volume=volume, averagePrice=1.0, received_at=received)
    return tuple({**dict.fromkeys(TICK.fieldNames()), **values}[f] for f in TICK.fieldNames())


def heartbeat(day):
    return tick(None, None, day, "00:00:00", at(day, "00:00:00"))


def bar(ticker, day, time, fetched, volume):
    values = dict(ticker=ticker, time=dt.datetime.fromisoformat(f"2024-01-{day:02d}T{time}"), volume=volume, fetched_at=fetched)
    return tuple({**dict.fromkeys(MINUTE_BAR.fieldNames()), **values}[f] for f in MINUTE_BAR.fieldNames())


def deliver(spark, path, schema, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/batch={i:03d}")


def run(spark, build, folder, stops=()):
    """Everything the stream writes; ``stops`` are numbers of batches after which it is stopped and started again."""
    for stop in [*stops, None]:
        query = st.write_stream(build(), f"{folder}/out", f"{folder}/checkpoint")
        if stop is None:
            query.processAllAvailable()
        while stop is not None and query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] < stop):
            query.awaitTermination(0.2)
        query.stop()
    return spark.read.parquet(f"{folder}/out").collect()


# A tick dated a day ahead arrives first.
AHEAD = [
    [tick(1, "A", 2, "09:00:10"), tick(2, "B", 3, "09:00:10", at(2, "09:00:30"))],
    [tick(3, "A", 2, "09:01:10")],
    [tick(4, "A", 2, "09:02:10"), tick(5, "C", 2, "09:00:00", at(2, "09:09:00"))],
    [heartbeat(6)],
]


@pytest.mark.parametrize("build", [st.minute_bars_stream, st.first_per_minute_stream, st.sliding_volume_stream, st.bursts_stream])
def test_a_tick_dated_ahead_costs_no_other(spark, scratch, build):
    deliver(spark, f"{scratch}/in", TICK, AHEAD)
    found = run(spark, lambda: build(st.tick_file_stream(spark, f"{scratch}/in")), scratch)
    tickers = [r.ticker for r in found]
    if build is st.sliding_volume_stream:
        assert {t: sum(r.trades for r in found if r.ticker == t) for t in "ABC"} == {"A": 15, "B": 5, "C": 5}
    elif build is st.bursts_stream:
        assert {r.ticker: r.trades for r in found} == {"A": 3, "B": 1, "C": 1}
    else:
        assert sorted(tickers) == ["A", "A", "A", "B", "C"]


@pytest.mark.parametrize("length, slide", [(300, 60), (90, 40)])
def test_sliding_windows_share_rows_of_the_state(spark, scratch, length, slide):
    ticks = [tick(i, "A", 2, f"09:{i:02d}:30", volume=i or None) for i in range(12)]
    deliver(spark, f"{scratch}/in", TICK, [ticks, [heartbeat(6)]])
    volumes = st.sliding_volume_stream(st.tick_file_stream(spark, f"{scratch}/in"), f"{length} seconds", f"{slide} seconds")
    query = st.write_stream(volumes, f"{scratch}/out", f"{scratch}/checkpoint")
    query.processAllAvailable()
    rows = max(o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"] if o["operatorName"] == "stateStoreSave")
    query.stop()
    want = {}
    for i in range(12):
        traded = int(at(2, f"09:{i:02d}:30").timestamp())
        for start in range(traded // slide * slide, traded - length, -slide):
            volume, trades = want.get(start, (0, 0))
            want[start] = volume + i, trades + 1
    epoch = dt.datetime(1970, 1, 1) + UTC_OFFSET
    found = spark.read.parquet(f"{scratch}/out").collect()
    assert sorted(((r.window_start - epoch).total_seconds(), r.volume, r.trades) for r in found) == sorted((s, *v) for s, v in want.items())
    assert {r.window_end - r.window_start for r in found} == {dt.timedelta(seconds=length)}
    assert rows < len(want) / 2


def test_silent_tickers(spark, scratch):
    batches = [
        [tick(1, "A", 2, "09:00:00"), tick(2, "B", 2, "09:00:00"), tick(3, "C", 2, "11:00:00", at(2, "09:00:02"))],
        [tick(4, "A", 2, "09:30:00"), tick(5, "B", 2, "09:30:01")],  # just in time, and a second late
        [tick(6, "A", 2, "09:40:00"), tick(6, "A", 2, "09:40:00"), tick(7, "A", 2, "09:55:00", at(2, "10:20:00"))],  # the last one doesn't count
        [tick(8, "B", 2, "11:00:01"), tick(9, "A", 2, "13:00:00")],
        [tick(11, "A", 2, "14:15:00"), tick(12, "B", 2, "14:15:01")],
        [heartbeat(4)],
    ]
    want = {("B", "09:00:00"), ("B", "09:30:01"), ("A", "09:40:00"), ("C", "11:00:00"), ("A", "13:00:00"), ("A", "14:15:00")}
    deliver(spark, f"{scratch}/in", TICK, batches)
    found = run(spark, lambda: monitors.silent_tickers_stream(st.tick_file_stream(spark, f"{scratch}/in")), scratch, stops=(2,))
    assert sorted((r.ticker, f"{r.last_tick:%H:%M:%S}") for r in found) == sorted(want)
    assert all(r.alert_at - r.last_tick == dt.timedelta(minutes=30) for r in found)


def test_bars_and_ticks_meet_once_settled(spark, scratch):
    ticks = [
        [tick(1, "A", 2, "09:00:10", volume=5), tick(1, "A", 2, "09:00:10", volume=5), tick(2, "A", 2, "09:00:50", volume=7)],
        [tick(3, "A", 2, "09:01:00", volume=None), tick(4, "B", 2, "09:01:00", volume=3), tick(5, "A", 2, "09:00:20", at(2, "09:10:21"), volume=9)],
        [tick(6, "A", 2, "09:02:00", volume=4)],
        [heartbeat(6)],
    ]
    bars = [
        [bar("A", 2, "09:00:00", at(2, "10:00:00"), 99), bar("A", 2, "09:01:00", at(2, "10:00:00"), None), bar("C", 2, "09:00:00", at(2, "10:00:00"), 1)],
        [bar("A", 2, "09:00:00", at(2, "20:00:00"), 12), bar("A", 2, "09:02:00", at(2, "20:00:00"), 5)],
        [bar("B", 2, "09:01:00", at(3, "09:01:01"), 3)],  # fetched too late
        [bar(None, 6, "00:00:00", at(6, "00:00:00"), None)],
    ]
    deliver(spark, f"{scratch}/ticks", TICK, ticks)
    deliver(spark, f"{scratch}/bars", MINUTE_BAR, bars)

    def build():
        return monitors.bar_tick_check_stream(st.tick_file_stream(spark, f"{scratch}/ticks"), monitors.bar_file_stream(spark, f"{scratch}/bars"))

    found = run(spark, build, scratch, stops=(1, 2))
    assert sorted((r.ticker, r.minute.minute, r.bar_volume, r.tick_volume, r.status) for r in found) == [
        ("A", 0, 12, 12, "match"), ("A", 1, None, None, "mismatch"), ("A", 2, 5, 4, "mismatch"),
        ("B", 1, None, 3, "tick_only"), ("C", 0, 1, None, "bar_only"),
    ]
