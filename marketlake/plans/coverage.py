"""Jobs that check market data against the instrument list."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import decode_utf8
from marketlake.operators.instruments import likely_instruments
from marketlake.sources.tables import read_table


def _sources(spark: SparkSession, table_dir: str) -> list[tuple[str, DataFrame]]:
    return [
        ("ticks", read_table(spark, table_dir, "ticks").select(F.col("ticker"))),
        ("minute_bars", read_table(spark, table_dir, "minute_bars").select(F.col("ticker"))),
        ("equity_bars", read_table(spark, table_dir, "equity_bars_raw").select(F.col("company").alias("ticker"))),
    ]


def unknown_tickers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ticker values in the market data that match no listed instrument, with row counts.

    Each source is counted per value first (merged map-side), so the
    anti-join against the instrument list sees one row per distinct value.
    """
    counts = None
    for name, df in _sources(spark, table_dir):
        c = df.filter(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.count("*").alias("rows"))
        c = c.select(F.lit(name).alias("source"), "ticker", "rows")
        counts = c if counts is None else counts.unionByName(c)
    listed = read_table(spark, table_dir, "instruments").select("ticker").filter(F.col("ticker").isNotNull()).distinct()
    return counts.join(listed, "ticker", "left_anti").select("source", "ticker", "rows")


def instrument_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per instrument, how much data each source holds for it; zero when nothing matches.

    Every source is reduced to one count per ticker (or coin name) before it
    joins the instrument list, so the joins carry one row per distinct key.
    """
    inst = read_table(spark, table_dir, "instruments").select("instrument_id", "ticker", "name", "asset_class")
    ticks = (
        read_table(spark, table_dir, "ticks")
        .select("ticker", "seq")
        .distinct()
        .groupBy("ticker")
        .agg(F.count("*").alias("ticks"))
    )
    bars = (
        read_table(spark, table_dir, "minute_bars")
        .select("ticker", "time")
        .distinct()
        .groupBy("ticker")
        .agg(F.count("*").alias("minute_bars"))
    )
    days = (
        read_table(spark, table_dir, "equity_bars_raw")
        .filter(F.col("date").isNotNull())
        .select(F.col("company").alias("ticker"), "date")
        .distinct()
        .groupBy("ticker")
        .agg(F.count("*").alias("equity_days"))
    )
    coin = (
        read_table(spark, table_dir, "topic_messages")
        .filter(F.col("topic") == "coin")
        .select(decode_utf8("msg_key").alias("name"), "topic_partition", "msg_offset")
        .distinct()
        .groupBy("name")
        .agg(F.count("*").alias("coin_messages"))
    )
    out = inst.join(ticks, "ticker", "left").join(bars, "ticker", "left").join(days, "ticker", "left")
    out = out.join(coin, "name", "left")
    return out.select(
        "instrument_id",
        "ticker",
        "asset_class",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["ticks", "minute_bars", "equity_days", "coin_messages"]],
    )


def unknown_ticker_matches(spark: SparkSession, table_dir: str, max_distance: int = 2) -> DataFrame:
    """The listed instruments that each unknown ticker value most likely stands for."""
    listed = read_table(spark, table_dir, "instruments").select("instrument_id", "ticker")
    values = reduce(DataFrame.unionByName, [df.where("ticker is not null").distinct() for _, df in _sources(spark, table_dir)]).distinct()
    return likely_instruments(values.join(listed, "ticker", "left_anti").withColumnRenamed("ticker", "value"), listed, max_distance)
