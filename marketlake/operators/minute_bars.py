"""Fetched one-minute bars: current versions, summaries, gaps and revisions.

The history service can return a bar more than once: overlapping fetches
repeat it exactly, later fetches revise it. The *current* bar of a
(ticker, time) is the version with the latest ``fetched_at``; it is picked
by a max over a struct led by ``fetched_at``, which merges map-side and
never depends on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import format_bar_time, week_start, week_window
from marketlake.schemas import INDEX_DATE_FORMAT, TICKER_SUMMARY_MAPPING

BAR_VALUES = ["open", "high", "low", "close", "volume"]


def current_bars(bars: DataFrame) -> DataFrame:
    """One row per (ticker, time): the version with the latest ``fetched_at``."""
    best = bars.groupBy("ticker", "time").agg(F.max(F.struct("fetched_at", *BAR_VALUES)).alias("_v"))
    return best.select("ticker", "time", *[F.col(f"_v.{c}").alias(c) for c in [*BAR_VALUES, "fetched_at"]])


def total_volume(current: DataFrame) -> DataFrame:
    """Total volume per ticker over current bars, NULL volumes ignored."""
    return current.groupBy("ticker").agg(F.sum("volume").alias("total_volume"))


def summary_measures(keys: list[str]) -> list[Column]:
    """The per-ticker summary aggregates over current bars (``time`` unique per ticker)."""
    return [
        F.sum("volume").alias("total_volume"),
        F.max("high").alias("max_high"),
        F.min("low").alias("min_low"),
        F.min("time").alias("_first"),
        F.min_by("open", "time").alias("first_open_value"),
        F.max("time").alias("_end"),
        F.max_by("open", "time").alias("end_open_value"),
    ]


def _finish_summary(agg: DataFrame, keys: list[str]) -> DataFrame:
    rng = F.try_divide(F.col("max_high") - F.col("min_low"), F.col("min_low")) * 100.0
    growth = F.try_divide(F.col("end_open_value") - F.col("first_open_value"), F.col("first_open_value")) * 100.0
    return agg.select(
        *keys,
        "companyType",
        "total_volume",
        "max_high",
        "min_low",
        F.date_format("_first", INDEX_DATE_FORMAT).alias("first_time"),
        "first_open_value",
        F.date_format("_end", INDEX_DATE_FORMAT).alias("end_time"),
        "end_open_value",
        rng.alias("price_range_percent"),
        growth.alias("growth"),
    )


def ticker_summary(current: DataFrame, company_types: DataFrame, by_week: bool = False) -> DataFrame:
    """Summary document per ticker (and per calendar week when ``by_week``).

    ``company_types`` holds one ``(ticker, company_type)`` row per ticker;
    it joins the aggregated rows, one per ticker or ticker-week, so the join
    input is small whatever the bar count.
    """
    keys = ["ticker", "week_start"] if by_week else ["ticker"]
    src = current.withColumn("week_start", week_start("time")) if by_week else current
    agg = src.groupBy(*keys).agg(*summary_measures(keys))
    types = company_types.select(F.col("ticker").alias("_ticker"), F.col("company_type").alias("companyType"))
    joined = agg.join(types, agg.ticker == types._ticker, "left").drop("_ticker")
    return _finish_summary(joined, keys)


_MAPPING_TYPES = {"keyword": "string", "long": "bigint", "double": "double"}


def conform_to_mapping(df: DataFrame, mapping=TICKER_SUMMARY_MAPPING) -> DataFrame:
    """Shape a table to an index mapping: keyword to text, long, double, date to formatted text."""
    cols = []
    for name, kind in mapping:
        c = F.col(name)
        if kind == "date":
            dt = df.schema[name].dataType.simpleString()
            cols.append((c if dt == "string" else F.date_format(c, INDEX_DATE_FORMAT)).alias(name))
        else:
            cols.append(c.try_cast(_MAPPING_TYPES[kind]).alias(name))
    return df.select(*cols)


def revisions(bars: DataFrame) -> DataFrame:
    """Bars fetched more than once with different values.

    Exact repeats collapse into one version first (a map-side distinct);
    first and last values are those of the earliest and latest fetch.
    """
    versions = bars.select("ticker", "time", *BAR_VALUES, "fetched_at").distinct()
    agg = versions.groupBy("ticker", "time").agg(
        F.count("*").alias("versions"),
        F.min_by("close", "fetched_at").alias("first_close"),
        F.max_by("close", "fetched_at").alias("last_close"),
        F.min_by("volume", "fetched_at").alias("first_volume"),
        F.max_by("volume", "fetched_at").alias("last_volume"),
    )
    return agg.filter(F.col("versions") >= 2)


# Default session minutes, exchange time, both ends inclusive.
DEFAULT_SESSIONS = [("09:15", "11:29"), ("13:00", "14:44")]


def _minute_of_day(hhmm: str) -> int:
    h, m = hhmm.split(":")
    return int(h) * 60 + int(m)


def missing_minutes(bars: DataFrame, sessions=DEFAULT_SESSIONS) -> DataFrame:
    """Per ticker-day, session minutes with a bar, without one, and bars outside the session.

    Session minutes are numbered 0..N-1 in order. After reducing bars to
    distinct minutes, a ticker-day holds at most one row per minute of the
    day, so the window that finds the first gap is bounded. With the present
    indexes sorted, the first gap is the number of leading rows whose index
    equals their position.
    """
    ranges = [(_minute_of_day(a), _minute_of_day(b)) for a, b in sessions]
    total = sum(b - a + 1 for a, b in ranges)
    mod = F.hour("_m") * 60 + F.minute("_m")
    idx, offset = None, 0
    for a, b in ranges:
        cond = (mod >= a) & (mod <= b)
        idx = F.when(cond, mod - a + offset) if idx is None else idx.when(cond, mod - a + offset)
        offset += b - a + 1
    minutes = (
        bars.select("ticker", F.to_date("time").alias("trade_date"), F.date_trunc("minute", "time").alias("_m"))
        .distinct()
        .withColumn("_idx", idx)
    )
    # Position among present session minutes; rows outside the session sort last.
    pos = F.row_number().over(Window.partitionBy("ticker", "trade_date").orderBy(F.col("_idx").asc_nulls_last())) - 1
    ranked = minutes.withColumn("_pos", pos)
    agg = ranked.groupBy("ticker", "trade_date").agg(
        F.count("_idx").alias("present"),
        F.count(F.when(F.col("_idx").isNull(), 1)).alias("outside"),
        F.count(F.when(F.col("_idx") == F.col("_pos"), 1)).alias("_first_gap"),
    )
    gap_mod = None
    offset = 0
    g = F.col("_first_gap")
    for a, b in ranges:
        n = b - a + 1
        cond = (g >= offset) & (g < offset + n)
        gap_mod = F.when(cond, g - offset + a) if gap_mod is None else gap_mod.when(cond, g - offset + a)
        offset += n
    first_missing = F.when(
        g < total, F.format_string("%02d:%02d", (gap_mod / 60).cast("int"), (gap_mod % 60).cast("int"))
    )
    return agg.select(
        "ticker",
        "trade_date",
        "present",
        (F.lit(total) - F.col("present")).cast("long").alias("missing"),
        "outside",
        first_missing.alias("first_missing"),
    )


def reconcile_with_ticks(current: DataFrame, tick_minutes: DataFrame) -> DataFrame:
    """Full outer join of bar volume and tick-summed volume per (ticker, minute)."""
    bars = current.select("ticker", F.col("time").alias("minute"), F.col("volume").alias("bar_volume"))
    ticks = tick_minutes.select("ticker", "minute", F.col("volume").alias("tick_volume"), F.lit(True).alias("_t"))
    bars = bars.withColumn("_b", F.lit(True))
    j = bars.join(ticks, ["ticker", "minute"], "full_outer")
    status = (
        F.when(F.col("_t").isNull(), "bar_only")
        .when(F.col("_b").isNull(), "tick_only")
        .when(F.col("bar_volume") == F.col("tick_volume"), "match")
        .otherwise("mismatch")
    )
    return j.select("ticker", "minute", "bar_volume", "tick_volume", status.alias("status"))


def history_window(bars: DataFrame, symbols: list[str] | None, start, end) -> DataFrame:
    """Bars of the given symbols (all when None) whose date of ``time`` lies in [start, end].

    Written as a range on ``time`` itself (start of ``start`` up to, not
    including, the day after ``end``), so the filter reaches the Parquet scan.
    """
    lo = start if not isinstance(start, str) else F.lit(start).cast("date")
    hi = end if not isinstance(end, str) else F.lit(end).cast("date")
    t = F.col("time")
    out = bars.filter((t >= lo.cast("timestamp_ntz")) & (t < F.date_add(hi, 1).cast("timestamp_ntz")))
    if symbols is not None:
        out = out.filter(F.col("ticker").isin(list(symbols)))
    return out


def week_bars(
    bars: DataFrame, as_of: str = "2023-12-13", back: int = 0, span: int = 0, tickers: list[str] | None = None
) -> DataFrame:
    """Each ticker's current bars in a week window, packed into one array ascending by time.

    The window (Monday of ``as_of``'s week minus ``back`` days, through
    ``span`` days later) is a filter on the bar date that reaches the scan;
    an array holds at most the minutes of the window, so it is bounded.
    """
    start, end = week_window(F.lit(as_of).cast("date"), back, span)
    sel = history_window(bars, tickers, start, end)
    cur = current_bars(sel)
    packed = cur.groupBy("ticker").agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("time").alias("_ts"), format_bar_time("time").alias("time"), *BAR_VALUES))
        ).alias("_bars")
    )
    return packed.select(
        "ticker",
        F.transform("_bars", lambda b: F.struct(*[b[c].alias(c) for c in ["time", *BAR_VALUES]])).alias("bars"),
    )
