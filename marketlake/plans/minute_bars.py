"""Batch jobs over fetched minute bars; each reads from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.parsing import to_json_keep_nulls
from marketlake.operators import minute_bars as mb
from marketlake.operators import ticks as tk
from marketlake.operators.instruments import company_types
from marketlake.sources.index import IndexConnection, read_index, write_index
from marketlake.sources.tables import read_table
from marketlake.sources.upserts import CuratedTable
from marketlake.workspace import run_dir

SUMMARY_SCHEMA = (
    "ticker STRING, companyType STRING, total_volume BIGINT, max_high DOUBLE, min_low DOUBLE, "
    "first_time STRING, first_open_value DOUBLE, end_time STRING, end_open_value DOUBLE, "
    "price_range_percent DOUBLE, growth DOUBLE"
)


def _bars(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "minute_bars")


def _current(spark: SparkSession, table_dir: str) -> DataFrame:
    return mb.current_bars(_bars(spark, table_dir))


def total_volume_per_ticker(spark: SparkSession, table_dir: str) -> DataFrame:
    """Total traded volume per ticker over current bars."""
    return mb.total_volume(_current(spark, table_dir))


def ticker_summary_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The per-ticker summary documents, shaped to the summary index mapping."""
    types = company_types(read_table(spark, table_dir, "instruments"))
    return mb.conform_to_mapping(mb.ticker_summary(_current(spark, table_dir), types))


def ticker_summary(
    spark: SparkSession, table_dir: str, conn: IndexConnection | None = None, index: str = "ticker_summary"
) -> DataFrame:
    """Write one summary document per ticker to the summary index, replacing what it held.

    Returns the documents the index holds afterwards.
    """
    conn = conn or IndexConnection(format="json", base_path=run_dir(spark, "index"))
    write_index(ticker_summary_rows(spark, table_dir), index, conn, mode="overwrite", id_column="ticker")
    return read_index(spark, index, conn, schema=SUMMARY_SCHEMA)


def weekly_ticker_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The summary measures per ticker and calendar week."""
    types = company_types(read_table(spark, table_dir, "instruments"))
    return mb.ticker_summary(_current(spark, table_dir), types, by_week=True)


def minute_bar_revisions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Minute bars fetched more than once with different values."""
    return mb.revisions(_bars(spark, table_dir)).select(
        "ticker", "time", "versions", "first_close", "last_close", "first_volume", "last_volume"
    )


def missing_minutes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Session minutes without a bar per ticker and day."""
    return mb.missing_minutes(_bars(spark, table_dir))


def bar_tick_reconciliation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bar volume against tick-summed volume per ticker-minute."""
    ticks = tk.minute_bars(read_table(spark, table_dir, "ticks")).select("ticker", "minute", "volume")
    return mb.reconcile_with_ticks(_current(spark, table_dir), ticks)


def week_minute_bars(
    spark: SparkSession,
    table_dir: str,
    as_of: str = "2023-12-13",
    back: int = 0,
    span: int = 0,
    tickers: list[str] | None = None,
) -> DataFrame:
    """Each ticker's current minute bars in a week window as one ordered array."""
    return mb.week_bars(_bars(spark, table_dir), as_of, back, span, tickers)


def week_minute_bars_json(spark: SparkSession, table_dir: str, **kw) -> DataFrame:
    """The weekly arrays serialised as one JSON text per ticker, NULL fields kept."""
    return week_minute_bars(spark, table_dir, **kw).select("ticker", to_json_keep_nulls("bars").alias("json"))


def curated_minute_bars(spark: SparkSession, table_dir: str, target: str | None = None) -> DataFrame:
    """Merge every fetched bar into a curated table holding the latest version per ticker-minute.

    Returns the curated table read back.
    """
    table = CuratedTable(spark, target or run_dir(spark, "curated_minute_bars"))
    table.merge(_bars(spark, table_dir))
    return table.read().select("ticker", "time", "open", "high", "low", "close", "volume", "fetched_at")
