"""Jobs over whole ticks: how their rows are dealt out and stored. All ticks are made up for the tests."""

from __future__ import annotations

import datetime as dt
import gzip
import json
from pathlib import Path

from marketlake.operators import ticks as tk
from marketlake.plans import ticks as plans
from marketlake.schemas import TICK


def made_up_ticks(spark, n: int = 90):
    at = dt.datetime(2024, 1, 2, 3, 0, 1)
    rows = [(i, "AAA", at.date(), "10:00:00", None, None, i % 7, 5.0, 1, 0.0, at) for i in range(n)]
    return spark.createDataFrame(rows + rows[:3] + [(4, "AAB", *rows[4][2:])], TICK)


def test_more_ticks_are_compared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tk, "TICKS_PER_TASK", 5)
    ticks = made_up_ticks(spark)
    assert tk.dealt_ticks(ticks, "seq").rdd.getNumPartitions() == 19
    found = {tuple(r) for r in tk.duplicate_ticks(ticks).select("seq", "copies", "distinct_versions", "identical").collect()}
    assert found == {(0, 2, 1, True), (1, 2, 1, True), (2, 2, 1, True), (4, 2, 2, False)}


def test_ticks_stay_in_place_when_tied_to_instruments(spark):
    listed = spark.createDataFrame([(1, "AAA")], "instrument_id long, ticker string")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        tied = tk.curate_ticks(made_up_ticks(spark), listed)
        assert "SortMergeJoin" not in tied._jdf.queryExecution().executedPlan().toString()
        assert tied.where("instrument_id = 1").count() == 93
    finally:
        spark.conf.set(key, before)


def test_minute_ticks_are_exported_compressed(spark, sf0001, scratch):
    found = plans.minute_ticks(spark, sf0001, f"{scratch}/out").count()
    lines = [json.loads(line) for f in Path(f"{scratch}/out").glob("part-*.json.gz") for line in gzip.open(f, "rt", encoding="utf-8")]
    assert len(lines) == found > 0 and all(set(x) == set(tk.MINUTE_TICK_COLUMNS) for x in lines)
