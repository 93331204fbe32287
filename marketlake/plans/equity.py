"""Batch jobs over daily equity bars.

Each job is a function of ``(spark, table_dir, ...)`` that reads the raw
text bars from ``table_dir`` and returns a DataFrame. Jobs that publish
(to a search index or a folder) write first and return what they wrote,
read back from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import schemas
from marketlake.operators import equity as eq
from marketlake.operators.instruments import company_types
from marketlake.sources.files import read_by_key, read_json_inferred, read_json_typed, write_by_key
from marketlake.sources.index import IndexConnection, read_index, write_index
from marketlake.sources.tables import read_table
from marketlake.workspace import run_dir

# The trading day the daily change job reports by default.
DEFAULT_DAY = "2023-12-15"


def raw_bars(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "equity_bars_raw")


def typed_bars(spark: SparkSession, table_dir: str) -> DataFrame:
    return eq.type_bars(raw_bars(spark, table_dir))


# Field names of the JSON files in which daily bars are delivered.
DELIVERED_FIELDS = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume", "company"]


def load_bar_files(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Typed bars from JSON files that hold an array of records each, every record kept.

    Field types are given, or inferred from the files with ``infer``; the rows are the same.
    """
    if infer:
        return eq.type_bars(eq.conform_bar_fields(read_json_inferred(spark, path, as_text=True)))
    schema = T.StructType([T.StructField(f, T.StringType()) for f in DELIVERED_FIELDS])
    return eq.type_bars(eq.conform_bar_fields(read_json_typed(spark, path, schema)))


def _default_index(spark: SparkSession, conn: IndexConnection | None) -> IndexConnection:
    return conn or IndexConnection(format="json", base_path=run_dir(spark, "index"))


def daily_change(spark: SparkSession, table_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Each bar's open-to-close percentage change on one trading day."""
    return eq.daily_change(typed_bars(spark, table_dir), day)


DAILY_CHANGE_SCHEMA = "company STRING, PercentageChange DOUBLE"


def publish_daily_change(
    spark: SparkSession,
    table_dir: str,
    day: str = DEFAULT_DAY,
    conn: IndexConnection | None = None,
    index: str = "daily_change",
) -> DataFrame:
    """Compute the daily change and replace the contents of a search index with it.

    Returns the documents the index holds afterwards. A failed write raises.
    """
    conn = _default_index(spark, conn)
    write_index(daily_change(spark, table_dir, day), index, conn, mode="overwrite")
    return read_index(spark, index, conn, schema=DAILY_CHANGE_SCHEMA)


def index_equity_bars(
    spark: SparkSession, table_dir: str, conn: IndexConnection | None = None, index: str = "equity_bars"
) -> DataFrame:
    """Type every raw bar and replace the contents of a search index with the typed rows."""
    conn = _default_index(spark, conn)
    write_index(typed_bars(spark, table_dir), index, conn, mode="overwrite")
    return read_index(spark, index, conn, schema=schemas.EQUITY_BAR)


def split_bars_by_company(spark: SparkSession, table_dir: str, target: str | None = None) -> DataFrame:
    """Type the raw bars and store them in one JSON folder per company, in one write.

    Rows with a NULL company are not stored. The write fails if ``target``
    exists. Returns all stored rows, read back from the folders.
    """
    target = target or run_dir(spark, "bars_by_company")
    write_by_key(typed_bars(spark, table_dir), "company", target, mode="errorifexists")
    return read_by_key(spark, target, schemas.EQUITY_BAR)


def company_bars(spark: SparkSession, table_dir: str, company: str = "ASGV") -> DataFrame:
    """All typed bars of one company, matched exactly; repeated rows included."""
    return eq.for_key(typed_bars(spark, table_dir), "company", company)


def distinct_companies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every distinct company text in the raw bars, NULL included."""
    return eq.distinct_keys(raw_bars(spark, table_dir), "company")


def bars_preview(spark: SparkSession, table_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` typed bars ordered by every column, NULLs last."""
    order = [F.col(c).asc_nulls_last() for c in ["company", "date", "open", "high", "low", "close", "adj_close", "volume"]]
    return eq.preview(typed_bars(spark, table_dir), n, order).select(*eq.TYPED_COLUMNS)


def validate_equity_bars(
    spark: SparkSession, table_dir: str, typed_target: str | None = None, quarantine_target: str | None = None
) -> DataFrame:
    """Check every raw bar against the bar rules in order.

    Valid rows go typed to the bar table (Parquet at ``typed_target``);
    invalid rows go with their raw text and reason to ``quarantine_target``.
    Typing is deterministic, so the two writes split the same checked rows.
    Returns every checked row, read back from both folders.
    """
    base = run_dir(spark, "validated_bars")
    typed_target = typed_target or f"{base}/typed"
    quarantine_target = quarantine_target or f"{base}/quarantine"
    checked = eq.validate_bars(raw_bars(spark, table_dir))
    raw_text = [f"raw_{c}" for c in eq.TYPED_COLUMNS if c != "company"]
    checked.filter(F.col("reason").isNull()).select(*eq.TYPED_COLUMNS).write.mode("errorifexists").parquet(
        typed_target
    )
    checked.filter(F.col("reason").isNotNull()).select(*eq.TYPED_COLUMNS, *raw_text, "reason").write.mode(
        "errorifexists"
    ).parquet(quarantine_target)
    valid = spark.read.parquet(typed_target).withColumn("reason", F.lit(None).cast("string"))
    invalid = spark.read.parquet(quarantine_target).select(*eq.TYPED_COLUMNS, "reason")
    return valid.unionByName(invalid)


def dedup_equity_bars(spark: SparkSession, table_dir: str) -> DataFrame:
    """One typed bar per company and day, with copy count and conflict flag."""
    return eq.dedup_bars(typed_bars(spark, table_dir))


def _clean(spark, table_dir, **kw) -> DataFrame:
    return eq.clean_bars(typed_bars(spark, table_dir), **kw)


def close_to_close_returns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily close-to-close return per company."""
    return eq.close_to_close_returns(_clean(spark, table_dir))


def moving_average_close(spark: SparkSession, table_dir: str) -> DataFrame:
    """Five- and twenty-bar simple moving averages of close."""
    return eq.moving_averages(_clean(spark, table_dir), (5, 20))


def rolling_volatility(spark: SparkSession, table_dir: str) -> DataFrame:
    """Twenty-bar rolling sample standard deviation of daily log returns."""
    return eq.rolling_volatility(_clean(spark, table_dir), 20)


def ewma_close(spark: SparkSession, table_dir: str, alpha: float = 0.1) -> DataFrame:
    """Exponentially weighted moving average of close."""
    return eq.ewma_close(_clean(spark, table_dir), alpha)


def longest_up_streak(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each company's longest run of up-closes and where its earliest such run ends."""
    return eq.longest_up_streak(_clean(spark, table_dir))


def max_drawdown(spark: SparkSession, table_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of close per company."""
    typed = typed_bars(spark, table_dir).filter(F.col("close") > 0)
    return eq.max_drawdown(eq.clean_bars(typed)).select("company", "bars", "max_drawdown")


def opening_gaps(spark: SparkSession, table_dir: str, threshold_pct: float = 2.0) -> DataFrame:
    """Bars opening at least two percent away from the previous close."""
    clean = _clean(spark, table_dir, require=("open", "close"), prefer=("close", "open"))
    return eq.opening_gaps(clean, threshold_pct)


def volume_spikes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bars with at least three times the trailing twenty-bar mean volume."""
    clean = _clean(spark, table_dir, require=("volume",), prefer=("volume",))
    return eq.volume_spikes(clean).select("company", "date", "volume", "avg_volume", "ratio")


def _movers_clean(spark, table_dir) -> DataFrame:
    typed = typed_bars(spark, table_dir).filter(F.col("open") != 0)
    return eq.clean_bars(typed, require=("open", "close"), prefer=("close", "open"))


def top_movers_daily(spark: SparkSession, table_dir: str, n: int = 10) -> DataFrame:
    """Each day's ten largest gainers and losers by open-to-close change."""
    return eq.top_movers(_movers_clean(spark, table_dir), n)


def market_breadth_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per day, the number of companies that rose, fell or stayed flat."""
    clean = _clean(spark, table_dir, require=("open", "close"), prefer=("close", "open"))
    return eq.market_breadth(clean)


def sector_daily_change(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean open-to-close change per company type and day.

    Bars join the instrument list on exact ticker text. The instrument list
    is reduced to one row per ticker first, so a repeated ticker cannot
    multiply bars; the join strategy is left to the planner, which
    broadcasts the list only when its measured size is under the broadcast
    threshold and shuffles both sides otherwise.
    """
    clean = _movers_clean(spark, table_dir)
    moves = clean.select("company", "date", eq.pct_change(F.col("open"), F.col("close")).alias("pct_change"))
    types = company_types(read_table(spark, table_dir, "instruments"))
    joined = moves.join(types, moves.company == types.ticker, "inner")
    return joined.groupBy("company_type", "date").agg(
        F.count("*").alias("companies"), F.avg("pct_change").alias("avg_change")
    )
