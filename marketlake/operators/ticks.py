"""Intraday trade ticks: bars, flows, mixes and audits.

Ticks replay: a record can be delivered more than once, every copy equal to
the first. :func:`unique_ticks` keeps each distinct row once, over just the
columns a job needs (always including ``seq``). It is a hash aggregate that
collapses copies map-side and shuffles on the whole row, ``seq`` included,
which spreads evenly whatever the ticker; the per-ticker aggregates after
it combine map-side before their own shuffle, so a ticker holding a large
share of all ticks never lands whole in one task.

Feed order within a ticker and day is ``time`` (``HH:mm:ss`` text, which
sorts chronologically) then ``seq``. First and last prices are ``min_by`` /
``max_by`` over that order, restricted to ticks that carry a price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import event_instant, local_minute, normalise_time_of_day, seconds_of_day, session_minute

TICK_COLUMNS = [
    "seq",
    "ticker",
    "trade_date",
    "time",
    "orderType",
    "investorType",
    "volume",
    "averagePrice",
    "orderCount",
    "prevPriceChange",
    "received_at",
]


def unique_ticks(ticks: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each distinct tick row once, projected to ``columns`` (all tick columns by default).

    Replayed copies of a record are equal in every column, so this keeps one
    row per ``seq``; being a distinct over plain columns it runs as a hash
    aggregate with map-side combining.
    """
    cols = list(dict.fromkeys(["seq", *(columns or TICK_COLUMNS)]))
    return ticks.select(*cols).distinct()


BAR_INPUT = ["ticker", "trade_date", "time", "averagePrice", "volume"]


def _priced_order() -> Column:
    price = F.col("averagePrice")
    return F.when(price.isNotNull(), F.struct(F.col("time"), F.col("seq")))


def ohlcv(price: str = "averagePrice") -> list[Column]:
    """Open, high, low, close and volume aggregates over ticks in feed order."""
    p = F.col(price)
    return [
        F.min_by(p, _priced_order()).alias("open"),
        F.max(p).alias("high"),
        F.min(p).alias("low"),
        F.max_by(p, _priced_order()).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Daily OHLCV bars and trade counts per ticker from unique ticks."""
    return unique_ticks(ticks, BAR_INPUT).groupBy("ticker", "trade_date").agg(*ohlcv(), F.count("*").alias("trades"))


def minute_bars(ticks: DataFrame) -> DataFrame:
    """One-minute OHLCV bars per ticker, minute in exchange-local time."""
    t = unique_ticks(ticks, BAR_INPUT).withColumn("minute", local_minute("trade_date", "time"))
    return t.groupBy("ticker", "minute").agg(*ohlcv())


def vwap(ticks: DataFrame, keys: tuple[str, ...] = ("ticker", "trade_date")) -> DataFrame:
    """Volume-weighted average price per key over ticks with a price and a volume."""
    priced = ticks.filter(F.col("averagePrice").isNotNull() & F.col("volume").isNotNull())
    agg = unique_ticks(priced, [*keys, "averagePrice", "volume"]).groupBy(*keys).agg(
        F.sum("volume").alias("total_volume"),
        F.sum(F.col("averagePrice") * F.col("volume")).alias("_notional"),
        F.count("*").alias("trades"),
    )
    return agg.withColumn("vwap", F.try_divide(F.col("_notional"), F.col("total_volume"))).drop("_notional")


def approx_distinct_tickers(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ticker texts per trade date (HyperLogLog++, mergeable map-side)."""
    return ticks.groupBy("trade_date").agg(
        F.approx_count_distinct("ticker", rsd).cast("double").alias("distinct_tickers")
    )


def approx_size_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile trade size per ticker from a mergeable quantile sketch.

    ``accuracy`` bounds the rank error at ``n / accuracy``; sketches are
    merged map-side, so a hot ticker costs one bounded sketch per task.
    """
    sized = unique_ticks(ticks.filter(F.col("volume").isNotNull()), ["ticker", "volume"])
    return sized.groupBy("ticker").agg(
        F.count("*").alias("n"),
        F.percentile_approx("volume", 0.5, accuracy).alias("p50"),
        F.percentile_approx("volume", 0.95, accuracy).alias("p95"),
    )


def sample_ticks(ticks: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Keep each distinct tick independently with probability ``fraction``.

    The draw is a seeded hash of ``seq``, so it is repeatable for the same
    seed regardless of partitioning or task retries, all copies of a record
    are kept or dropped together, and only the kept rows are deduplicated.
    """
    u = F.shiftrightunsigned(F.xxhash64(F.col("seq"), F.lit(seed)), 11).cast("double") / float(2**53)
    return unique_ticks(ticks.filter(u < F.lit(fraction))).select(*TICK_COLUMNS)


def order_flow(ticks: DataFrame) -> DataFrame:
    """Buy-initiated, sell-initiated and other volume per ticker and day, and their imbalance."""
    vol = F.coalesce(F.col("volume"), F.lit(0))
    is_buy = F.coalesce(F.col("orderType") == "Buy Up", F.lit(False))
    is_sell = F.coalesce(F.col("orderType") == "Sell Down", F.lit(False))
    agg = unique_ticks(ticks, ["ticker", "trade_date", "orderType", "volume"]).groupBy("ticker", "trade_date").agg(
        F.sum(F.when(is_buy, vol).otherwise(0)).alias("buy_volume"),
        F.sum(F.when(is_sell, vol).otherwise(0)).alias("sell_volume"),
        F.sum(F.when(~is_buy & ~is_sell, vol).otherwise(0)).alias("other_volume"),
    )
    b, s = F.col("buy_volume"), F.col("sell_volume")
    return agg.withColumn("imbalance", F.try_divide((b - s).cast("double"), (b + s).cast("double")))


def investor_mix(ticks: DataFrame) -> DataFrame:
    """Volume, trades and share of the ticker-day volume per investor type.

    The share's window runs over the aggregated rows, a handful per
    ticker-day, not over ticks.
    """
    mix_cols = ["ticker", "trade_date", "investorType", "volume"]
    agg = unique_ticks(ticks.filter(F.col("volume").isNotNull()), mix_cols).groupBy("ticker", "trade_date", "investorType").agg(
        F.sum("volume").alias("volume"), F.count("*").alias("trades")
    )
    day_total = F.sum("volume").over(Window.partitionBy("ticker", "trade_date"))
    return agg.withColumn("share", F.try_divide(F.col("volume").cast("double"), day_total.cast("double")))


def block_trades(ticks: DataFrame, min_volume: int = 100_000) -> DataFrame:
    """Single trades of at least ``min_volume`` shares, with their notional value."""
    big = unique_ticks(ticks.filter(F.col("volume") >= min_volume), ["ticker", "trade_date", "time", "volume", "averagePrice"])
    return big.select(
        "seq", "ticker", "trade_date", "time", "volume", (F.col("volume") * F.col("averagePrice")).alias("notional")
    )


# Trading sessions by exchange time: name and start, in order; each runs to the next start.
SESSIONS = [("auction", "00:00:00"), ("morning", "09:15:00"), ("break", "11:30:00"), ("afternoon", "13:00:00")]


def session_of(time_text) -> Column:
    """The session name of an ``HH:mm:ss`` time."""
    t = normalise_time_of_day(time_text)
    expr = None
    for name, start in reversed(SESSIONS[1:]):
        expr = F.when(t >= start, name) if expr is None else expr.when(t >= start, name)
    return expr.when(t.isNotNull(), SESSIONS[0][0])


def session_ranges(ticks: DataFrame) -> DataFrame:
    """High, low, volume and trades per ticker, day and session."""
    t = unique_ticks(ticks, BAR_INPUT).withColumn("session", session_of("time"))
    return t.groupBy("ticker", "trade_date", "session").agg(
        F.max("averagePrice").alias("high"),
        F.min("averagePrice").alias("low"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("trades"),
    )


def latest_price(ticks: DataFrame) -> DataFrame:
    """Each ticker's last priced tick in feed order (date, time, seq).

    A plain max over a struct: copies of a tick are equal, so no
    deduplication is needed, and the max merges map-side.
    """
    last = (
        ticks.filter(F.col("averagePrice").isNotNull())
        .groupBy("ticker")
        .agg(F.max(F.struct("trade_date", "time", "seq", "averagePrice")).alias("_last"))
    )
    return last.select(
        "ticker",
        F.col("_last.trade_date").alias("trade_date"),
        F.col("_last.time").alias("time"),
        F.col("_last.seq").alias("seq"),
        F.col("_last.averagePrice").alias("price"),
    )


def late_ticks(ticks: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Ticks received more than ``delay_seconds`` after they traded (exchange time UTC+7)."""
    ev = event_instant("trade_date", "time")
    t = ticks.withColumn("event_time", ev).withColumn(
        "_delay_us", F.unix_micros("received_at") - F.unix_micros("event_time")
    )
    late = unique_ticks(
        t.filter(F.col("_delay_us") > F.lit(delay_seconds * 1_000_000)), ["ticker", "event_time", "received_at", "_delay_us"]
    )
    return late.select(
        "seq",
        "ticker",
        "event_time",
        "received_at",
        F.floor(F.col("_delay_us") / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )


# About the most whole ticks that a task compares at once.
TICKS_PER_TASK = 300_000


def dealt_ticks(ticks: DataFrame, *keys: str) -> DataFrame:
    """``ticks`` with equal ``keys`` in one task, in as many tasks as their number asks for.

    Grouping by the keys and more columns then needs no other shuffle, and a task's memory doesn't grow with the table.
    """
    least = ticks.sparkSession.sparkContext.defaultParallelism
    return ticks.repartition(max(least, -(-ticks.count() // TICKS_PER_TASK)), *keys)


def duplicate_ticks(ticks: DataFrame) -> DataFrame:
    """``seq`` values delivered more than once, with copy and version counts.

    Distinct versions are whole rows compared with NULL equal to NULL.
    """
    versions = dealt_ticks(ticks, "seq").groupBy(*TICK_COLUMNS).agg(F.count("*").alias("_n"))
    per_seq = versions.groupBy("seq").agg(F.sum("_n").alias("copies"), F.count("*").alias("distinct_versions"))
    return per_seq.filter(F.col("copies") > 1).withColumn("identical", F.col("distinct_versions") == 1)


MINUTE_TICK_COLUMNS = [
    "ticker",
    "trade_date",
    "total_minutes",
    "time",
    "seq",
    "orderType",
    "investorType",
    "volume",
    "averagePrice",
    "orderCount",
    "prevPriceChange",
]


def minute_ticks(ticks: DataFrame) -> DataFrame:
    """The latest tick of each session minute per ticker and day (ties: largest seq).

    A max over a struct led by time and seq, merged map-side; the volumes of
    the other ticks of the minute are discarded, not summed.
    """
    carried = [c for c in MINUTE_TICK_COLUMNS if c not in ("ticker", "trade_date", "total_minutes")]
    t = ticks.withColumn("total_minutes", session_minute("time"))
    agg = t.groupBy("ticker", "trade_date", "total_minutes").agg(F.max(F.struct(*carried)).alias("_t"))
    out = agg.select("ticker", "trade_date", "total_minutes", *[F.col(f"_t.{c}").alias(c) for c in carried])
    return out.withColumn("time", normalise_time_of_day("time")).select(*MINUTE_TICK_COLUMNS)


def curate_ticks(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every tick with ``instrument_id`` and ``listed``, the ticker of its instrument; both NULL if unlisted.

    Tickers match without surrounding spaces and in any case of A to Z. If several instruments match, the one
    with the smallest id does. The instrument list goes to every task, so the ticks stay where they are.
    """

    def plain(c: str) -> Column:
        return F.translate(F.trim(c), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")

    known = instruments.filter(F.col("instrument_id").isNotNull()).groupBy(plain("ticker").alias("_ticker")).agg(
        F.min(F.struct("instrument_id", F.col("ticker").alias("listed"))).alias("_i")
    )
    return ticks.withColumn("_ticker", plain("ticker")).join(F.broadcast(known), "_ticker", "left").drop("_ticker").select("*", "_i.*").drop("_i")


def trade_markouts(ticks: DataFrame, horizon_seconds: int = 300, stretch_seconds: int = 1800) -> DataFrame:
    """Mean price move, in percent, in the time after buy- and sell-initiated trades.

    Each ticker's day is cut into stretches, so that a busy ticker spreads over many tasks. The ticks of the
    horizon after a stretch are copied into it; they give later prices but aren't counted there.
    """
    price = F.col("averagePrice")
    usable = ticks.select("seq", "ticker", "trade_date", "time", "orderType", "investorType", "averagePrice").distinct()
    usable = usable.filter((price > 0) & (price < float("inf"))).withColumn("at", seconds_of_day("time"))
    own = F.floor(F.col("at") / stretch_seconds)
    first = F.greatest(F.floor((F.col("at") - horizon_seconds) / stretch_seconds), F.lit(0))
    rows = usable.withColumn("own", own).withColumn("stretch", F.explode(F.sequence(first, own)))
    ahead = Window.partitionBy("ticker", "trade_date", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, horizon_seconds)
    later = F.max(F.struct("at", "seq", "averagePrice")).over(ahead)["averagePrice"]
    moves = rows.withColumn("move", (later - price) / price * 100).filter(
        (F.col("own") == F.col("stretch")) & F.col("orderType").isin("Buy Up", "Sell Down")
    )
    return moves.groupBy("trade_date", "investorType", "orderType").agg(F.count("*").alias("trades"), F.avg("move").alias("avg_move"))
