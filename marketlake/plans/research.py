"""Batch jobs for research and risk: signals, co-movement, regimes and forecasts.

Each job is a function of ``(spark, table_dir, ...)`` over the tables in ``table_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import comovement, direction, regimes, signals
from marketlake.operators.equity import clean_bars, close_to_close_returns
from marketlake.operators.minute_bars import current_bars
from marketlake.operators.sketches import TickerSketches
from marketlake.plans.equity import typed_bars
from marketlake.sources.tables import read_table
from marketlake.workspace import run_dir


def _priced(spark: SparkSession, table_dir: str, price: str = "close") -> DataFrame:
    """One bar per company and day with a positive price, the largest one."""
    return clean_bars(typed_bars(spark, table_dir).where(F.col(price) > 0), require=(price,), prefer=(price,))


def crossover_backtest(spark: SparkSession, table_dir: str, short: int = 5, long: int = 20) -> DataFrame:
    """The trades that the moving-average crossover rule would have made on adjusted closes."""
    return signals.crossover_trades(_priced(spark, table_dir, "adj_close"), short=short, long=long)


def double_bottoms(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every double bottom in the companies' closes, with its breakout."""
    return signals.double_bottoms(_priced(spark, table_dir))


def market_beta(spark: SparkSession, table_dir: str, min_days: int = 10) -> DataFrame:
    """How strongly each company moves with the market as a whole."""
    return comovement.market_beta(close_to_close_returns(_priced(spark, table_dir)), min_days)


def return_profile_clusters(spark: SparkSession, table_dir: str, clusters: int = 8) -> DataFrame:
    """Groups of companies whose daily returns have a similar course over the period."""
    return comovement.profile_clusters(close_to_close_returns(_priced(spark, table_dir)), clusters)


def similar_price_paths(spark: SparkSession, table_dir: str, k: int = 5, band: int = 5, min_bars: int = 20) -> DataFrame:
    """For each company the ``k`` whose closes took the most similar course, up to ``band`` bars apart."""
    return comovement.similar_paths(comovement.price_paths(_priced(spark, table_dir), min_bars), k, band)


def volatility_regimes(spark: SparkSession, table_dir: str, strength: float = 3.0) -> DataFrame:
    """Calm and restless periods of each ticker's minute-by-minute price moves."""
    return regimes.volatility_regimes(current_bars(read_table(spark, table_dir, "minute_bars")), strength)


def next_day_direction_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every company and day the probability that its next close is higher."""
    bars = clean_bars(typed_bars(spark, table_dir).where("close > 0"), prefer=("close", "open", "volume"))
    return direction.next_day_direction(bars, direction.tick_flows(read_table(spark, table_dir, "ticks")))


def tickers_traded_in_period(spark: SparkSession, table_dir: str, target: str | None = None) -> DataFrame:
    """The estimated number of tickers traded in each period of days, from stored daily sketches.

    The sketches are kept in ``target``, where later runs add their days.
    """
    sketches = TickerSketches(spark, target or run_dir(spark, "ticker_sketches"))
    sketches.add(read_table(spark, table_dir, "ticks"))
    return sketches.periods()
