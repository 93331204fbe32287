"""Batch jobs over intraday trade ticks; each reads ``ticks`` from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import event_instant
from marketlake.operators import ticks as tk
from marketlake.schemas import TICK
from marketlake.sources.files import export_json
from marketlake.sources.tables import read_table
from marketlake.workspace import run_dir


def _ticks(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "ticks")


def daily_bars_from_ticks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily OHLCV bars and trade counts per ticker."""
    return tk.daily_bars(_ticks(spark, table_dir)).select(
        "ticker", "trade_date", "open", "high", "low", "close", "volume", "trades"
    )


def minute_bars_from_ticks(spark: SparkSession, table_dir: str) -> DataFrame:
    """One-minute OHLCV bars per ticker in exchange time."""
    return tk.minute_bars(_ticks(spark, table_dir)).select("ticker", "minute", "open", "high", "low", "close", "volume")


def vwap_by_ticker_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """Volume-weighted average price per ticker and day."""
    return tk.vwap(_ticks(spark, table_dir)).select("ticker", "trade_date", "total_volume", "vwap")


def approx_distinct_tickers_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated distinct tickers traded per day."""
    return tk.approx_distinct_tickers(_ticks(spark, table_dir))


def approx_trade_size_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated median and 95th percentile trade size per ticker."""
    return tk.approx_size_quantiles(_ticks(spark, table_dir))


def sample_ticks(spark: SparkSession, table_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of distinct ticks."""
    return tk.sample_ticks(_ticks(spark, table_dir), fraction, seed)


def order_flow_imbalance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Buy against sell volume per ticker and day."""
    return tk.order_flow(_ticks(spark, table_dir)).select(
        "ticker", "trade_date", "buy_volume", "sell_volume", "other_volume", "imbalance"
    )


def investor_type_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of each ticker-day's volume per investor type."""
    return tk.investor_mix(_ticks(spark, table_dir)).select(
        "ticker", "trade_date", "investorType", "volume", "trades", "share"
    )


def block_trades(spark: SparkSession, table_dir: str, min_volume: int = 100_000) -> DataFrame:
    """Single trades of at least ``min_volume`` shares."""
    return tk.block_trades(_ticks(spark, table_dir), min_volume)


def session_ranges(spark: SparkSession, table_dir: str) -> DataFrame:
    """High, low, volume and trades per ticker, day and session."""
    return tk.session_ranges(_ticks(spark, table_dir)).select(
        "ticker", "trade_date", "session", "high", "low", "volume", "trades"
    )


def latest_price(spark: SparkSession, table_dir: str) -> DataFrame:
    """The last traded price of every ticker."""
    return tk.latest_price(_ticks(spark, table_dir))


def late_ticks(spark: SparkSession, table_dir: str, delay_seconds: int = 600) -> DataFrame:
    """Ticks received more than the delay after they traded."""
    return tk.late_ticks(_ticks(spark, table_dir), delay_seconds)


def duplicate_ticks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tick records delivered more than once."""
    return tk.duplicate_ticks(_ticks(spark, table_dir)).select("seq", "copies", "distinct_versions", "identical")


def minute_ticks(spark: SparkSession, table_dir: str, target: str | None = None) -> DataFrame:
    """The latest tick of each session minute, exported as gzipped JSON Lines with NULLs written.

    Returns the exported records, read back with their schema.
    """
    target = target or run_dir(spark, "minute_ticks")
    out = tk.minute_ticks(_ticks(spark, table_dir))
    export_json(out, target, compression="gzip")
    return spark.read.schema(out.schema).json(target)


def trade_markouts(spark: SparkSession, table_dir: str, horizon_seconds: int = 300) -> DataFrame:
    """How far prices move after buy- and sell-initiated trades, per day and investor type."""
    return tk.trade_markouts(_ticks(spark, table_dir), horizon_seconds)


# Parts of a trading day that are cleaned and written by different tasks.
DAY_PARTS = 64


def curated_ticks(
    spark: SparkSession, table_dir: str, target: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Ticks tied to their listed instrument, stored by trading day; those of unknown tickers go to ``quarantine``.

    Both tables are replaced, so running again on the same input adds no row. Returns the stored ticks.
    """
    base = run_dir(spark, "curated_ticks")
    target, quarantine = target or f"{base}/ticks", quarantine or f"{base}/quarantine"
    ticks, instruments = _ticks(spark, table_dir), read_table(spark, table_dir, "instruments")
    unlisted = tk.curate_ticks(ticks, instruments).filter(F.col("instrument_id").isNull())
    unlisted.select(*TICK.fieldNames()).distinct().write.mode("overwrite").parquet(quarantine)
    # Copies of a tick have the same day and part, so one shuffle serves both to drop them and to write by day.
    parts = ticks.withColumn("day", F.col("trade_date")).withColumn("part", F.pmod(F.xxhash64("seq"), F.lit(DAY_PARTS)))
    tied = tk.curate_ticks(tk.dealt_ticks(parts, "day", "part").distinct(), instruments).filter(F.col("instrument_id").isNotNull())
    kept = tied.select(
        "seq", "instrument_id", F.col("listed").alias("ticker"), "trade_date", event_instant("trade_date", "time").alias("traded_at"),
        "orderType", "investorType", "volume", "averagePrice", "received_at", "day",
    )
    kept.write.mode("overwrite").partitionBy("day").parquet(target)
    return spark.read.schema(kept.drop("day").schema).parquet(target).drop("day")
