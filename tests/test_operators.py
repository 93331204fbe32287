"""Operators on small rows built here, with repeated, NULL and tied rows."""

from __future__ import annotations

import datetime as dt

from marketlake import schemas
from marketlake.operators import equity as eq
from marketlake.operators import minute_bars as mb
from marketlake.operators import ticks as tk
from marketlake.sources.files import read_by_key, write_by_key

D = dt.date(2023, 12, 1)


def _ticks(spark, rows):
    full = []
    for r in rows:
        seq, ticker, day, time, vol, price = r
        full.append((seq, ticker, day, time, "Buy Up", "SHEEP", vol, price, 1, 0.0, dt.datetime(2023, 12, 1, 3, 0)))
    return spark.createDataFrame(full, schemas.TICK)


def test_minute_ticks_keeps_latest_tick_of_minute(spark):
    t = _ticks(
        spark,
        [
            (1, "AAA", D, "10:00:05", 100, 1.0),
            (2, "AAA", D, "10:00:50", 200, 2.0),
            (2, "AAA", D, "10:00:50", 200, 2.0),
            (3, "BBB", D, "10:00:10", 300, 3.0),
            (4, "AAA", dt.date(2023, 12, 4), "10:00:10", 400, 4.0),
            (5, "AAA", D, "10:00:50", 500, 5.0),
        ],
    )
    rows = {(r.ticker, r.trade_date, r.total_minutes): (r.seq, r.time, r.volume) for r in tk.minute_ticks(t).collect()}
    assert rows == {
        ("AAA", D, 45): (5, "10:00:50", 500),
        ("BBB", D, 45): (3, "10:00:10", 300),
        ("AAA", dt.date(2023, 12, 4), 45): (4, "10:00:10", 400),
    }


def test_daily_bars_count_copies_once_and_skip_null_prices(spark):
    t = _ticks(
        spark,
        [
            (1, "AAA", D, "09:00:01", 100, None),
            (2, "AAA", D, "09:00:02", 100, 10.0),
            (2, "AAA", D, "09:00:02", 100, 10.0),
            (3, "AAA", D, "09:00:02", None, 12.0),
            (4, "AAA", D, "14:00:00", 50, 11.0),
            (5, "AAA", D, "14:30:00", 50, None),
        ],
    )
    r = tk.daily_bars(t).first()
    assert (r.open, r.high, r.low, r.close, r.volume, r.trades) == (10.0, 12.0, 10.0, 11.0, 300, 5)


def test_sample_is_repeatable_and_keeps_copies_together(spark):
    rows = [(i, "AAA", D, "10:00:00", 1, 1.0) for i in range(2000)] + [(7, "AAA", D, "10:00:00", 1, 1.0)]
    t = _ticks(spark, rows)
    a = sorted(r.seq for r in tk.sample_ticks(t, 0.1, seed=3).collect())
    b = sorted(r.seq for r in tk.sample_ticks(t.repartition(7), 0.1, seed=3).collect())
    assert a == b and len(a) == len(set(a))
    assert abs(len(a) - 200) <= 4 * (2000 * 0.1 * 0.9) ** 0.5 + 1
    c = sorted(r.seq for r in tk.sample_ticks(t, 0.1, seed=4).collect())
    assert c != a


def test_session_of(spark):
    df = spark.createDataFrame([(t,) for t in ["09:14:59", "09:15:00", "11:29:59", "11:30:00", "12:59:59", "13:00:00"]], "t string")
    got = [r[0] for r in df.select(tk.session_of("t")).collect()]
    assert got == ["auction", "morning", "morning", "break", "break", "afternoon"]


def _bars(spark, rows):
    return spark.createDataFrame(rows, schemas.MINUTE_BAR)


def test_current_bars_and_summary_single_bar(spark):
    t = dt.datetime(2023, 12, 1, 9, 15)
    f1, f2 = dt.datetime(2023, 12, 1, 10), dt.datetime(2023, 12, 1, 11)
    bars = _bars(
        spark,
        [("AAA", t, 10.0, 11.0, 9.0, 10.5, 100, f1), ("AAA", t, 10.0, 12.0, 9.0, 11.5, 150, f2), ("AAA", t, 10.0, 12.0, 9.0, 11.5, 150, f2)],
    )
    cur = mb.current_bars(bars)
    assert [(r.close, r.volume) for r in cur.collect()] == [(11.5, 150)]
    types = spark.createDataFrame([("AAA", "bank")], "ticker string, company_type string")
    s = mb.ticker_summary(cur, types).first()
    assert s.first_time == s.end_time == "2023-12-01 09:15:00"
    assert s.growth == 0.0 and s.companyType == "bank" and s.total_volume == 150
    assert abs(s.price_range_percent - (12.0 - 9.0) / 9.0 * 100) < 1e-12


def test_missing_minutes_first_gap_and_outside(spark):
    f = dt.datetime(2023, 12, 1, 16)
    minutes = [dt.datetime(2023, 12, 1, 9, 15 + i) for i in range(3)] + [dt.datetime(2023, 12, 1, 9, 20), dt.datetime(2023, 12, 1, 9, 5)]
    bars = _bars(spark, [("AAA", m, 1.0, 1.0, 1.0, 1.0, 1, f) for m in minutes])
    r = mb.missing_minutes(bars).first()
    assert (r.present, r.missing, r.outside, r.first_missing) == (4, 236, 1, "09:18")
    full = [dt.datetime(2023, 12, 2, 9, 15) + dt.timedelta(minutes=i) for i in range(135)]
    full += [dt.datetime(2023, 12, 2, 13, 0) + dt.timedelta(minutes=i) for i in range(105)]
    r = mb.missing_minutes(_bars(spark, [("BBB", m, 1.0, 1.0, 1.0, 1.0, 1, f) for m in full])).first()
    assert (r.present, r.missing, r.first_missing) == (240, 0, None)
    r = mb.missing_minutes(_bars(spark, [("CCC", m, 1.0, 1.0, 1.0, 1.0, 1, f) for m in full[:135]])).first()
    assert r.first_missing == "13:00"


def test_write_by_key_keeps_key_text(spark, scratch):
    rows = [(D, 1.0, 1.0, 1.0, 1.0, 1.0, 1, c) for c in ["007", "A/B", None, "", "007"]]
    df = spark.createDataFrame(rows, schemas.EQUITY_BAR)
    target = f"{scratch}/by_company"
    write_by_key(df, "company", target)
    back = read_by_key(spark, target, schemas.EQUITY_BAR)
    assert sorted(r.company for r in back.collect()) == ["", "007", "007", "A/B"]
    one = read_by_key(spark, f"{target}/company_value=007", schemas.EQUITY_BAR)
    assert [r.company for r in one.collect()] == ["007", "007"]


def test_validation_reasons_in_rule_order(spark):
    # Bar text made up for the test, each row breaking one rule.
    good = ["2023-12-01", "10", "12", "9", "11", "11", "100.0"]
    rows = [
        (*good, "AAA"),
        (*good, "  "),
        ("2023-12-1", *good[1:], "AAA"),
        (good[0], "0", *good[2:], "AAA"),
        (good[0], "n/a", *good[2:], "AAA"),
        (*good[:6], "-5", "AAA"),
        (*good[:6], "1e6", "AAA"),
        (good[0], "10", "8", "9", "11", "11", "100", "AAA"),
    ]
    df = spark.createDataFrame(rows, schemas.RAW_EQUITY_BAR)
    got = [r.reason for r in eq.validate_bars(df).collect()]
    assert got == [None, "no_company", "bad_date", "bad_price", "bad_price", "bad_volume", "bad_volume", "bad_range"]


def test_dedup_bars_conflict_flag(spark):
    rows = [
        (D, 1.0, 2.0, 0.5, 1.5, None, 10, "AAA"),
        (D, 1.0, 2.0, 0.5, 1.5, None, 10, "AAA"),
        (D, 1.0, 2.0, 0.5, 1.6, None, 10, "BBB"),
        (D, 1.0, 2.0, 0.5, 1.5, None, 10, "BBB"),
    ]
    out = {r.company: (r.copies, r.conflict, r.close) for r in eq.dedup_bars(spark.createDataFrame(rows, schemas.EQUITY_BAR)).collect()}
    assert out == {"AAA": (2, False, 1.5), "BBB": (2, True, 1.6)}


def test_first_element_time(spark):
    from marketlake.functions import first_element_time

    df = spark.createDataFrame(
        [([("10:16:54",), ("10:15:00",)],), ([],), ([None],), ([("9:1",)],)], "t array<struct<time: string>>"
    )
    assert [r[0] for r in df.select(first_element_time("t")).collect()] == ["10:16:54", None, None, None]


def test_history_window(spark):
    f = dt.datetime(2023, 12, 12)
    rows = [(t, dt.datetime(2023, 12, d, 9, 15), 1.0, 1.0, 1.0, 1.0, 1, f) for t in ["A", "B"] for d in (10, 11, 12)]
    out = mb.history_window(_bars(spark, rows), ["A"], "2023-12-11", "2023-12-11")
    assert [(r.ticker, r.time.day) for r in out.collect()] == [("A", 11)]


def test_command_line_lists_and_runs(spark, sf0001, scratch, capsys):
    from marketlake.__main__ import main

    assert main(["--list"]) == 0
    assert "daily_change" in capsys.readouterr().out.split()
    assert main(["distinct_companies", "--tables", sf0001, "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_recommended_conf_sizes_partitions():
    from marketlake.session import recommended_conf

    assert recommended_conf()["spark.sql.shuffle.partitions"] == "200"
    big = recommended_conf(100 * 1024**4)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2) + 1
    assert big["spark.sql.adaptive.enabled"] == "true"
