"""Jobs keep every pair, tick and response at the edges: batch borders, late ticks, odd names and failing sinks."""

from __future__ import annotations

import datetime as dt
import http.client
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.functions import feed_day, feed_url, first_element_time, normalise_time_of_day, parse_bars, parse_date
from marketlake.plans import equity
from marketlake.schemas import TICK
from marketlake.sources import feed
from marketlake.streaming import alerts
from marketlake.streaming import ticks as st
from marketlake.workspace import shared_dir


def tick(seq, ticker, time_, received):
    values = {"seq": seq, "ticker": ticker, "trade_date": dt.date(2024, 1, 2), "time": time_, "volume": 1, "averagePrice": 1.0, "orderCount": 1, "prevPriceChange": 0.0}
    return tuple({**dict.fromkeys(TICK.fieldNames()), **values, "received_at": received}[f] for f in TICK.fieldNames())


def test_tick_at_the_edge_of_the_allowance_is_kept(spark, scratch):
    # exchange time is seven hours ahead of UTC
    arrival = dt.datetime(2024, 1, 2, 3, 10, 0, tzinfo=dt.timezone.utc)
    steps = [[tick(1, "AAA", "10:09:59", arrival)], [tick(2, "AAA", "10:10:00", arrival)], [tick(3, "BBB", "10:00:10", arrival)]]
    query = None
    for i, rows in enumerate(steps):
        spark.createDataFrame(rows, TICK).coalesce(1).write.parquet(f"{scratch}/in/step={i}")
        stream = st.tick_file_stream(spark, f"{scratch}/in")
        query = st.write_stream(st.first_per_minute_stream(stream), f"{scratch}/out", f"{scratch}/ck", trigger_once=True)
        query.awaitTermination()
    assert {r.seq for r in spark.read.parquet(f"{scratch}/out").collect()} == {1, 2, 3}


def test_fetch_takes_any_name_and_any_http_error(spark, scratch, monkeypatch):
    names = ["Bitcoin Cash", "Đồng Việt"]
    for n in names:
        with open(f"{scratch}/{n}", "w") as f:
            f.write("[]")
    requests = feed.feed_requests(spark.createDataFrame([(n,) for n in names], "name string"), f"file://{scratch}/", slices=0)
    assert {(r.coin, r.status, r.body) for r in feed.fetch_feed(requests).collect()} == {(n, 200, "[]") for n in names}

    def broken(*_, **__):
        raise http.client.BadStatusLine("?")

    monkeypatch.setattr(feed.urllib.request, "urlopen", broken)
    status, body, error = feed._get("http://feed.example/", 1.0)
    assert status is None and body is None and error


def test_only_json_is_parsed(spark):
    texts = ["[{'Name': 'x'}]", '[{"Close": NaN}]', '[{"Name": "x", "Close": "NaN"}]', '[{"Name": "x"}]']
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_bars("t").alias("b")).collect()
    assert found[0].b is None and found[3].b[0].Name == "x"
    assert all(not r.b or r.b[0].Close is None for r in found)


def test_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Session())


# Message values made up for the test, with the names of their bars (None: no bars) and why they have none.
ODD_JSON = [
    ('[{"Name": "a"}, 5, null]', ["a", None], None),
    ('[{"Name": "x", "Name": "b"}]', ["b"], None),
    (' {"Name": "c"} ', ["c"], None),
    ('[{"Name": "d"}] trailing', None, "not_json"),
    ("[]]", None, "not_json"),
    ("[1], [2]", None, "not_json"),
    ("[{'Name': 'e'}]", None, "not_json"),
    ('[{"Close": NaN}]', None, "not_json"),
    ("", None, "not_json"),
    (None, None, "not_json"),
    (" null", None, "json_null"),
    ("[ ]", [], "empty_array"),
    ('["text", 1, [2]]', None, "no_objects"),
    ("12", None, "no_objects"),
]


def test_running_vwap_counts_every_tick_once(spark, scratch):
    at = dt.datetime(2024, 1, 2, 3, 10, 0, tzinfo=dt.timezone.utc)
    old = at - dt.timedelta(minutes=25)
    steps = [[tick(1, "AAA", "10:09:59", at), tick(2, "BBB", "10:09:59", at)], [tick(3, "AAA", "09:45:00", old), tick(1, "AAA", "10:09:59", at)]]

    def run(checkpoint):
        stream = st.tick_file_stream(spark, f"{scratch}/in")
        st.running_vwap_serving(spark, stream, f"{scratch}/vwap", f"{scratch}/{checkpoint}", trigger_once=True).awaitTermination()
        return {r.ticker: (r.trades, r.total_volume) for r in st.read_running_vwap(spark, f"{scratch}/vwap").collect()}

    for i, rows in enumerate(steps):
        spark.createDataFrame(rows, TICK).coalesce(1).write.parquet(f"{scratch}/in/step={i}")
        found = run("first")
    assert found == {"AAA": (2, 2), "BBB": (1, 1)}
    spark.createDataFrame([tick(4, "BBB", "10:11:00", at)], TICK).coalesce(1).write.parquet(f"{scratch}/in/step=2")
    assert run("second") == {"AAA": (2, 2), "BBB": (2, 2)}


def test_one_alert_per_ticker_day_and_direction(spark, scratch):
    day, at = dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 10, 0, tzinfo=dt.timezone.utc)
    bars = [("AAA", dt.date(2023, 12, 28), 9.0), ("AAA", dt.date(2023, 12, 29), 0.1), ("AAA", day, 5.0), ("BBB", day, 0.1)]
    closes = spark.createDataFrame(bars, "company string, date date, close double")

    def trade(seq, ticker, price, seconds):
        return seq, ticker, day, at + dt.timedelta(seconds=seconds), price

    steps = [
        [trade(5, "AAA", 105.0, 9), trade(4, "AAA", 106.0, 9), trade(1, "AAA", 107.0, 20), trade(2, "AAA", 104.9, 0), trade(3, "BBB", 900.0, 0)],
        [trade(6, "AAA", 200.0, 30), trade(7, "AAA", 95.0, 31), trade(8, "AAA", None, 30), trade(9, None, 1.0, 30)],
    ]

    def run(checkpoint):
        stream = st.tick_file_stream(spark, f"{scratch}/in")
        alerts.price_alerts_serving(spark, stream, closes, f"{scratch}/alerts", f"{scratch}/{checkpoint}", trigger_once=True).awaitTermination()
        found = alerts.read_price_alerts(spark, f"{scratch}/alerts").collect()
        return sorted((r.ticker, r.direction, r.seq, r.prev_close, round(r.move, 6)) for r in found)

    for i, rows in enumerate(steps):
        rows = spark.createDataFrame(rows, "seq long, ticker string, trade_date date, received_at timestamp, averagePrice double")
        rows.coalesce(1).write.parquet(f"{scratch}/in/step={i}")
        found = run("first")
    assert found == [("AAA", "down", 7, 100.0, -5.0), ("AAA", "up", 4, 100.0, 6.0)]
    assert run("second") == found


@pytest.mark.parametrize("infer", [False, True])
def test_delivered_bar_files(spark, scratch, infer):
    # A delivery made up for the test; the second bar has numbers instead of text and lacks fields.
    with open(f"{scratch}/bars.json", "w") as f:
        f.write("""[{"Date": "2024-01-02", "Open": "1.5", "Adj Close": "1.25", "Volume": "9007199254740993.5", "company": " aB "},
            {"Date": "2024-02-30", "Open": 2,
             "Close": "n/a"}]""")
    first, second = sorted(equity.load_bar_files(spark, scratch, infer).collect(), key=lambda r: r.open)
    assert first == (dt.date(2024, 1, 2), 1.5, None, None, None, 1.25, 9007199254740993, " aB ")
    assert second == (None, 2.0, None, None, None, None, None, None)


def test_a_final_line_break_spoils_dates_and_times(spark):
    row = spark.range(1).select(
        parse_date(F.lit("2024-01-02\n")).alias("day"),
        feed_day(F.lit("2024-01-02T10:00:00.0\n")).alias("feed"),
        normalise_time_of_day(F.lit("10:00:00\n")).alias("time"),
        first_element_time(F.array(F.struct(F.lit("10:00:00\n").alias("time")))).alias("first"),
        normalise_time_of_day(F.lit("10:00:00")).alias("good"),
    ).first()
    assert tuple(row) == (None, None, None, None, "10:00:00")
