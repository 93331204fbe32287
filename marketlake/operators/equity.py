"""Daily equity bars: typing, cleaning and per-company series measures.

Raw bars are all text. :func:`type_bars` types them in one projection and
keeps every row. Most measures work on *clean bars*: one bar per company and
day, picked deterministically among copies by :func:`clean_bars`.

Scale notes. Cleaning is a hash aggregate on (company, date) with partial
aggregation, so repeated rows are collapsed before the shuffle and a hot
company spreads over its many days. Series measures then use windows
partitioned by company; after cleaning a company holds at most one row per
trading day, so a window partition is bounded by the number of days, not by
the size of the input.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions import parse_date, parse_price, parse_volume, pct_change, ratio_change
from marketlake.functions.parsing import DECIMAL_PATTERN, VOLUME_PATTERN
from marketlake.schemas import PRICE_COLUMNS

TYPED_COLUMNS = ["date", "open", "high", "low", "close", "adj_close", "volume", "company"]


def type_bars(raw: DataFrame) -> DataFrame:
    """Type raw text bars: strict dates, decimal prices, truncated whole volumes.

    Every row is kept, NULLs included, and ``company`` is passed through as
    given. Columns other than the eight bar fields are kept after them.
    """
    typed = {"date": parse_date("date"), "volume": parse_volume("volume")}
    typed.update({c: parse_price(c) for c in PRICE_COLUMNS})
    others = [c for c in raw.columns if c not in TYPED_COLUMNS]
    return raw.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in TYPED_COLUMNS], *others)


def conform_bar_fields(delivered: DataFrame) -> DataFrame:
    """Text bars from records with the source's field names, such as ``Adj Close``; absent fields are NULL."""
    named = {c.lower().replace(" ", "_"): c for c in delivered.columns}
    return delivered.select(
        *[(F.col(f"`{named[c]}`") if c in named else F.lit(None)).cast("string").alias(c) for c in TYPED_COLUMNS]
    )


def on_date(df: DataFrame, day: str) -> DataFrame:
    """Bars of one trading day; NULL dates never match."""
    return df.filter(F.col("date") == F.lit(day).cast("date"))


def for_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows whose ``key`` equals ``value`` exactly (case-sensitive; never NULL)."""
    return df.filter(F.col(key) == F.lit(value))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct values of ``key``, NULL included, compared as exact text."""
    return df.select(key).distinct()


def preview(df: DataFrame, n: int = 20, order_by: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order (a top-n, not a scan of everything to the driver)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def clean_bars(
    typed: DataFrame,
    require: tuple[str, ...] = ("close",),
    prefer: tuple[str, ...] = ("close",),
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """One bar per (company, date).

    Rows need a company, a date and every column in ``require``. Among the
    rows of a key the one with the largest ``prefer`` columns, in order, is
    kept (NULLs lowest); the remaining ``extra`` columns break any tie so the
    choice never depends on row order.
    """
    cond = F.col("company").isNotNull() & F.col("date").isNotNull()
    for c in require:
        cond = cond & F.col(c).isNotNull()
    cols = list(dict.fromkeys([*prefer, *extra]))
    return (
        typed.filter(cond)
        .groupBy("company", "date")
        .agg(F.max(F.struct(*cols)).alias("_best"))
        .select("company", "date", *[F.col(f"_best.{c}").alias(c) for c in cols])
    )


def by_company() -> Window:
    return Window.partitionBy("company").orderBy("date")


def daily_change(typed: DataFrame, day: str) -> DataFrame:
    """Each bar's open-to-close percentage change on ``day``; rows are not deduplicated."""
    return on_date(typed, day).select(
        "company", pct_change(F.col("open"), F.col("close")).alias("PercentageChange")
    )


def close_to_close_returns(clean: DataFrame) -> DataFrame:
    """Previous clean bar's date and close and the simple return against it."""
    w = by_company()
    return (
        clean.select("company", "date", "close")
        .withColumn("prev_date", F.lag("date").over(w))
        .withColumn("prev_close", F.lag("close").over(w))
        .withColumn("daily_return", ratio_change(F.col("close"), F.col("prev_close")))
    )


def moving_averages(clean: DataFrame, lengths: tuple[int, ...] = (5, 20)) -> DataFrame:
    """Simple moving averages of close over the last ``n`` clean bars; NULL until ``n`` exist."""
    out = clean.select("company", "date", "close")
    for n in lengths:
        w = by_company().rowsBetween(-(n - 1), 0)
        out = out.withColumn(f"sma_{n}", F.when(F.count("close").over(w) == n, F.avg("close").over(w)))
    return out


def rolling_volatility(clean: DataFrame, length: int = 20) -> DataFrame:
    """Sample standard deviation of daily log returns over the last ``length`` clean bars."""
    w = by_company()
    prev = F.lag("close").over(w)
    out = clean.select("company", "date", "close").withColumn("_prev", prev)
    out = out.withColumn(
        "log_return",
        F.when((F.col("close") > 0) & (F.col("_prev") > 0), F.ln(F.col("close") / F.col("_prev"))),
    )
    roll = by_company().rowsBetween(-(length - 1), 0)
    return out.select(
        "company",
        "date",
        "log_return",
        F.when(F.count("log_return").over(roll) >= 2, F.stddev_samp("log_return").over(roll)).alias(
            f"volatility_{length}"
        ),
    )


EWMA_SCHEMA = T.StructType(
    [
        T.StructField("company", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("ewma", T.DoubleType()),
    ]
)


def ewma_close(clean: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Exponentially weighted moving average of close, bar by bar, per company.

    The recursion ``ewma = alpha * close + (1 - alpha) * previous ewma``
    has no built-in window form, so each company's clean bars (at most one
    per trading day) are ordered and folded in one grouped pandas call.
    """

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="mergesort")
        pdf["ewma"] = pdf["close"].ewm(alpha=alpha, adjust=False).mean()
        return pdf[["company", "date", "close", "ewma"]]

    return clean.select("company", "date", "close").groupBy("company").applyInPandas(fold, EWMA_SCHEMA)


def longest_up_streak(clean: DataFrame) -> DataFrame:
    """Longest run of consecutive bars closing above the previous close, and where it ends.

    Runs are numbered by counting the non-up bars so far (gaps and islands);
    each run is reduced to its length and last date, and the company keeps
    the longest, earliest run.
    """
    w = by_company()
    up = F.coalesce(F.col("close") > F.lag("close").over(w), F.lit(False))
    flagged = clean.select("company", "date", "close").withColumn("_up", up)
    flagged = flagged.withColumn(
        "_run", F.sum(F.when(F.col("_up"), 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = flagged.groupBy("company", "_run").agg(
        F.count(F.when(F.col("_up"), 1)).alias("_len"),
        F.max(F.when(F.col("_up"), F.col("date"))).alias("_end"),
    )
    return runs.groupBy("company").agg(
        F.max("_len").alias("longest_streak"),
        F.min_by("_end", F.struct(-F.col("_len"), F.col("_end"))).alias("streak_end"),
    ).select(
        "company",
        F.col("longest_streak").cast("long").alias("longest_streak"),
        F.when(F.col("longest_streak") > 0, F.col("streak_end")).alias("streak_end"),
    )


def max_drawdown(clean: DataFrame) -> DataFrame:
    """Largest fall from the running peak close, as a fraction, and the bar count."""
    peak = F.max("close").over(by_company().rowsBetween(Window.unboundedPreceding, 0))
    dd = clean.select("company", "date", "close").withColumn("_dd", (peak - F.col("close")) / peak)
    return dd.groupBy("company").agg(F.count("*").alias("bars"), F.max("_dd").alias("max_drawdown"))


def opening_gaps(clean: DataFrame, threshold_pct: float = 2.0) -> DataFrame:
    """Bars opening at least ``threshold_pct`` percent away from the previous close."""
    w = by_company()
    out = clean.select("company", "date", "open", "close").withColumn("prev_close", F.lag("close").over(w))
    out = out.withColumn("gap_pct", F.try_divide(F.col("open") - F.col("prev_close"), F.col("prev_close")) * 100.0)
    return out.filter(F.abs("gap_pct") >= threshold_pct).select(
        "company",
        "date",
        "prev_close",
        "open",
        "gap_pct",
        F.when(F.col("gap_pct") > 0, "up").otherwise("down").alias("direction"),
    )


def volume_spikes(clean: DataFrame, factor: float = 3.0, lookback: int = 20, min_bars: int = 5) -> DataFrame:
    """Bars whose volume is at least ``factor`` times the mean of the previous ``lookback`` bars."""
    w = by_company().rowsBetween(-lookback, -1)
    out = clean.select("company", "date", "volume").withColumn(
        "avg_volume", F.when(F.count("volume").over(w) >= min_bars, F.avg("volume").over(w))
    )
    return out.filter((F.col("avg_volume") > 0) & (F.col("volume") >= factor * F.col("avg_volume"))).withColumn(
        "ratio", F.col("volume") / F.col("avg_volume")
    )


def top_movers(clean: DataFrame, n: int = 10) -> DataFrame:
    """Per day, the ``n`` largest gainers and ``n`` largest losers by open-to-close change.

    Ranking is a per-date top-n, planned as a window group limit so each task
    keeps only ``n`` candidates per date before the final rank.
    """
    moves = clean.select("date", "company", pct_change(F.col("open"), F.col("close")).alias("pct_change"))
    out = []
    for direction, order in (("gainer", F.col("pct_change").desc()), ("loser", F.col("pct_change").asc())):
        w = Window.partitionBy("date").orderBy(order, F.col("company").asc())
        out.append(
            moves.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select("date", F.lit(direction).alias("direction"), F.col("rank").cast("int"), "company", "pct_change")
        )
    return out[0].unionByName(out[1])


def market_breadth(clean: DataFrame) -> DataFrame:
    """Per day, how many clean bars rose, fell or stayed flat from open to close."""
    return clean.groupBy("date").agg(
        F.count(F.when(F.col("close") > F.col("open"), 1)).alias("advancers"),
        F.count(F.when(F.col("close") < F.col("open"), 1)).alias("decliners"),
        F.count(F.when(F.col("close") == F.col("open"), 1)).alias("unchanged"),
    )


def dedup_bars(typed: DataFrame) -> DataFrame:
    """One typed bar per (company, date) with a copy count and a conflict flag.

    The kept values are those of the copy with the largest close, then open,
    high, low, adj_close and volume (NULLs lowest). Copies conflict when the
    smallest and largest copy differ, NULL comparing equal to NULL.
    """
    values = F.struct("close", "open", "high", "low", "adj_close", "volume")
    agg = (
        typed.filter(F.col("company").isNotNull() & F.col("date").isNotNull())
        .groupBy("company", "date")
        .agg(F.count("*").alias("copies"), F.max(values).alias("_hi"), F.min(values).alias("_lo"))
    )
    return agg.select(
        "company",
        "date",
        *[F.col(f"_hi.{c}").alias(c) for c in ["open", "high", "low", "close", "adj_close", "volume"]],
        "copies",
        (~F.col("_hi").eqNullSafe(F.col("_lo"))).alias("conflict"),
    )


# Quarantine reasons, in the order the rules are checked.
VALIDATION_REASONS = ["no_company", "bad_date", "bad_price", "bad_volume", "bad_range"]


def validation_reason(raw_prefix: str = "raw_") -> Column:
    """The first rule a bar breaks, NULL when it is valid.

    Expects typed columns next to the raw text columns ``<raw_prefix><name>``.
    """

    def raw(c: str) -> Column:
        return F.col(f"{raw_prefix}{c}")

    no_company = F.col("company").isNull() | F.col("company").rlike(r"^\s*$")
    bad_date = F.col("date").isNull()
    bad_price = F.lit(False)
    for c in PRICE_COLUMNS:
        bad_price = bad_price | ~F.coalesce(raw(c).rlike(DECIMAL_PATTERN), F.lit(False))
    for c in ["open", "high", "low", "close"]:
        bad_price = bad_price | ~F.coalesce(F.col(c) > 0, F.lit(False))
    volume_text_ok = F.coalesce(raw("volume").rlike(VOLUME_PATTERN), F.lit(False))
    bad_volume = ~volume_text_ok | F.coalesce(F.trim(raw("volume")).try_cast("double") < 0, F.lit(False))
    lo, hi = F.col("low"), F.col("high")
    bad_range = (lo > F.col("open")) | (lo > F.col("close")) | (lo > hi) | (hi < F.col("open")) | (hi < F.col("close"))
    return (
        F.when(no_company, "no_company")
        .when(bad_date, "bad_date")
        .when(bad_price, "bad_price")
        .when(bad_volume, "bad_volume")
        .when(bad_range, "bad_range")
    )


def validate_bars(raw: DataFrame) -> DataFrame:
    """Every raw bar typed, with its raw text kept as ``raw_*`` and the first broken rule as ``reason``."""
    raw_cols = [F.col(c).alias(f"raw_{c}") for c in TYPED_COLUMNS if c != "company"]
    typed = type_bars(raw.select(*TYPED_COLUMNS, *raw_cols))
    return typed.withColumn("reason", validation_reason())
