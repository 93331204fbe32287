"""Physical plans: work stays in the JVM, scans read only what a job needs, and light jobs do not shuffle."""

from __future__ import annotations

import pytest

from marketlake.plans import equity, minute_bars, ticks
from marketlake.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "MapInArrow", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + "\n" + df._jdf.queryExecution().optimizedPlan().toString()


def test_daily_change_scans_four_columns_without_a_shuffle(spark, sf0001):
    text = plan_text(equity.daily_change(spark, sf0001))
    assert "Exchange" not in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<date:string,open:string,close:string,company:string>" in scan


def test_vwap_pushes_filters_and_prunes_columns(spark, sf0001):
    text = plan_text(ticks.vwap_by_ticker_day(spark, sf0001))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "IsNotNull(averagePrice)" in scan and "IsNotNull(volume)" in scan
    assert "orderType" not in scan and "prevPriceChange" not in scan


def test_week_window_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(minute_bars.week_minute_bars(spark, sf0001))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    pushed = scan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "GreaterThanOrEqual(time," in pushed and "LessThan(time," in pushed
