"""Streaming jobs over the tick stream.

Each job takes a streaming DataFrame of ticks (any source: a topic, a file
stream) and output and checkpoint folders, and returns the started
``StreamingQuery``. Every job checkpoints, so a stopped job restarts where it
left off without emitting a row twice.

Event time is ``trade_date`` plus ``time`` in exchange time (UTC+7) as a UTC
instant; watermarks run on it, because Spark rejects watermarks on
``TIMESTAMP_NTZ``. Windows are reported in exchange-local time. A tick is
*late* when it arrives more than the allowance after its event time; jobs
with a lateness rule drop late ticks by that rule, row by row, and use the
same allowance as watermark delay, which bounds their state.

Windows close when the watermark passes their end, i.e. when newer ticks
arrive. A source that goes quiet can send a *heartbeat*: a record with a
NULL ``seq`` (real ticks always have one) and an event time. A tick dated after
its arrival waits in the state until its time has come: it doesn't move the
watermark, so no other tick becomes late by it. Heartbeats
move the watermark, closing the windows behind it, and are never counted:
aggregates count ``seq`` and keep only groups that hold a tick. That check
sits above the stateful operators on purpose; a plain ``seq IS NOT NULL``
filter would be pushed below the watermark, into the scan, and the
heartbeat would never reach the watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions import event_instant, instant_to_local, local_minute
from marketlake.operators.ticks import ohlcv
from marketlake.schemas import TICK
from marketlake.sources.upserts import PartitionedTable

ALLOWANCE_SECONDS = 600


def _interval(seconds: int) -> str:
    return f"{seconds} seconds"


def with_event_time(ticks: DataFrame) -> DataFrame:
    """Add ``event_time`` (UTC instant) and ``delay_us`` (arrival minus event time, microseconds)."""
    t = ticks.withColumn("event_time", event_instant("trade_date", "time"))
    return t.withColumn("delay_us", F.unix_micros("received_at") - F.unix_micros("event_time"))


def with_clock(ticks: DataFrame, event_time: str, delay_seconds: int, lead_seconds: int = 0) -> DataFrame:
    """Set a watermark on ``event_time`` that ticks dated after their arrival don't move ahead.

    Ticks whose ``event_time`` is over ``lead_seconds`` after their arrival take a way of their own,
    with a watermark that is never behind that of the others. Of a query's watermarks the least
    counts (``spark.sql.streaming.multipleWatermarkPolicy`` is ``min`` by default).
    """
    delay = _interval(delay_seconds)
    ahead = F.coalesce(F.unix_micros(event_time) - F.unix_micros("received_at") > lead_seconds * 1_000_000, F.lit(False))
    # The second filter names the watermark's column, so it stays above the watermark, which sees all ticks.
    return ticks.where(~ahead).withWatermark(event_time, delay).union(ticks.withWatermark(event_time, delay).where(ahead))


def on_time(ticks: DataFrame, allowance_seconds: int = ALLOWANCE_SECONDS) -> DataFrame:
    """Ticks that arrived within the allowance, once each (copies share seq and event time).

    The watermark lags one second more, since a tick exactly at it counts as late.
    """
    t = with_event_time(ticks).filter(F.col("delay_us") <= F.lit(allowance_seconds * 1_000_000))
    return with_clock(t, "event_time", allowance_seconds + 1).dropDuplicates(["seq", "event_time"])


def _ticks_only(agg: DataFrame) -> DataFrame:
    """Drop groups made only of heartbeats (no tick was counted)."""
    return agg.filter(F.col("_ticks") > 0).drop("_ticks")


def _tick_count():
    return F.count("seq").alias("_ticks")


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger_once: bool, name: str | None) -> StreamingQuery:
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if trigger_once:
        w = w.trigger(availableNow=True)
    return w.start(path)


def minute_bars_stream(ticks: DataFrame, allowance_seconds: int = ALLOWANCE_SECONDS) -> DataFrame:
    """One-minute OHLCV bars per ticker over on-time ticks, emitted when the window closes."""
    agg = on_time(ticks, allowance_seconds).groupBy("ticker", F.window("event_time", "1 minute")).agg(*ohlcv(), _tick_count())
    return _ticks_only(agg).select(
        "ticker", instant_to_local(F.col("window.start")).alias("minute"), "open", "high", "low", "close", "volume"
    )


# Sliding windows that share a row of the state.
WINDOWS_PER_ROW = 5


def _micros(interval: str) -> Column:
    """The length of an interval such as ``5 minutes`` in microseconds."""
    return F.unix_micros(F.timestamp_micros(F.lit(0)) + F.lit(interval).cast("interval"))


def sliding_volume_stream(
    ticks: DataFrame, length: str = "5 minutes", slide: str = "1 minute", allowance_seconds: int = ALLOWANCE_SECONDS
) -> DataFrame:
    """Traded volume and trades per ticker in sliding windows over on-time ticks.

    A few consecutive windows share a row of the state, since a row for each window would multiply every
    tick by the number of its windows. They come out together, once the last of them closes.
    """
    span, step = " ".join([length] + [slide] * (WINDOWS_PER_ROW - 1)), " ".join([slide] * WINDOWS_PER_ROW)
    t = on_time(ticks, allowance_seconds).withColumn("_span", F.window("event_time", span, step))
    since = F.unix_micros("event_time") - F.unix_micros("_span.start")
    sums = []
    for i in range(WINDOWS_PER_ROW):
        inside = (since >= _micros(slide) * i) & (since < _micros(slide) * i + _micros(length))
        sums += [F.sum(F.when(inside, F.coalesce("volume", F.lit(0)))).alias(f"volume_{i}"), F.count(F.when(inside, F.col("seq"))).alias(f"trades_{i}")]
    agg = t.groupBy("ticker", "_span").agg(*sums)
    start = F.unix_micros("_span.start")
    windows = F.array(*[
        F.struct((start + _micros(slide) * i).alias("start"), F.col(f"volume_{i}").alias("volume"), F.col(f"trades_{i}").alias("trades"))
        for i in range(WINDOWS_PER_ROW)
    ])
    return agg.select("ticker", F.inline(windows)).where("trades > 0").select(
        "ticker",
        instant_to_local(F.timestamp_micros("start")).alias("window_start"),
        instant_to_local(F.timestamp_micros(F.col("start") + _micros(length))).alias("window_end"),
        "volume",
        "trades",
    )


def bursts_stream(ticks: DataFrame, gap_seconds: int = 300, allowance_seconds: int = ALLOWANCE_SECONDS) -> DataFrame:
    """Bursts of trading per ticker: runs of ticks each less than ``gap_seconds`` after the previous one.

    Built on session windows. Spark merges a tick into a session when it
    starts no later than the session's end (last tick plus gap), so a tick
    exactly one gap after the previous one would join it; the session gap is
    therefore one microsecond short of ``gap_seconds``, which makes the run
    condition strict. ``burst_end`` is the last tick plus the full gap.
    """
    gap = f"{gap_seconds * 1_000_000 - 1} microseconds"
    agg = on_time(ticks, allowance_seconds).groupBy("ticker", F.session_window("event_time", gap)).agg(
        F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"),
        F.count("seq").alias("trades"),
        F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"),
        _tick_count(),
    )
    return _ticks_only(agg).select(
        "ticker",
        instant_to_local(F.col("_first")).alias("burst_start"),
        (instant_to_local(F.col("_last")) + F.make_dt_interval(secs=F.lit(gap_seconds).cast("decimal(18,6)"))).alias(
            "burst_end"
        ),
        "trades",
        "volume",
    )


def dedup_stream(sdf: DataFrame, keys: list[str], event_time: str, delay: str | None) -> DataFrame:
    """Keep the first arrival per key, with state bounded by a watermark on ``event_time``.

    Without a ``delay``, ``sdf`` already has that watermark.

    ``event_time`` joins the deduplication key, so a key's state is dropped
    once the watermark passes it and any later arrival of that key is late
    and dropped too: a key is never emitted twice.
    """
    marked = sdf.withWatermark(event_time, delay) if delay else sdf
    return marked.dropDuplicates([*keys, event_time])


def first_per_minute_stream(ticks: DataFrame, allowance_seconds: int = ALLOWANCE_SECONDS) -> DataFrame:
    """The first-arriving tick per ticker and exchange minute, with bounded state.

    The watermark column is the end of the tick's minute as an instant, and
    it is part of the deduplication key, so the state of a minute is dropped
    once the watermark passes its end, and any later tick of that minute is
    late and dropped with it: no key is ever emitted twice. A tick that
    arrives within the allowance of its own event time is never late: the
    watermark lags by the allowance and one minute, so it stays before the end
    of that tick's minute.
    """
    t = with_event_time(ticks)
    minute_us = F.lit(60_000_000)
    minute_end = F.timestamp_micros(F.floor(F.unix_micros("event_time") / minute_us) * minute_us + minute_us)
    t = t.withColumn("_minute_end", minute_end).withColumn("minute_ts", local_minute("trade_date", "time"))
    deduped = dedup_stream(with_clock(t, "_minute_end", allowance_seconds + 60, lead_seconds=60), ["ticker"], "_minute_end", None)
    # After the keyed deduplication (seq is not a key), so it stays above the watermark.
    return deduped.filter(F.col("seq").isNotNull()).select("ticker", "minute_ts", "seq")


def write_stream(df: DataFrame, path: str, checkpoint: str, trigger_once: bool = False, name: str | None = None) -> StreamingQuery:
    """Append a windowed or deduplicated stream to Parquet files; the file sink log makes it exactly-once."""
    return _file_sink(df, path, checkpoint, trigger_once, name)


LATEST_PRICE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("ticker_bucket", T.IntegerType()),
    ]
)

# Hash buckets of the latest-price table; a batch rewrites only the buckets of its tickers.
PRICE_BUCKETS = 64


def latest_price_serving(
    spark: SparkSession, ticks: DataFrame, table_path: str, checkpoint: str, trigger_once: bool = False
) -> StreamingQuery:
    """Keep a serving table of each ticker's last priced tick in feed order (date, time, seq).

    After each micro-batch the batch's per-ticker last tick is merged into
    the stored row by taking the later one in feed order, so a tick arriving
    after a later one never replaces it. The table is partitioned into hash
    buckets of the ticker and a batch rewrites only the buckets it touches.
    Taking the later tick is idempotent, so replaying a batch after a
    restart changes nothing and loses no update.
    """
    table = PartitionedTable(spark, table_path, LATEST_PRICE, "ticker_bucket")

    def last():
        return F.max(F.struct("trade_date", "time", "seq", "price")).alias("_l")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = batch.select("ticker", "trade_date", "time", "seq", F.col("averagePrice").alias("price"))
        bucket = F.pmod(F.xxhash64("ticker"), F.lit(PRICE_BUCKETS)).cast("int")
        latest = latest.groupBy("ticker").agg(last()).select("ticker", "_l.*").withColumn("ticker_bucket", bucket)

        def rule(stored: DataFrame, inc: DataFrame) -> DataFrame:
            merged = stored.unionByName(inc).groupBy("ticker", "ticker_bucket").agg(last())
            return merged.select("ticker", "_l.*", "ticker_bucket")

        table.upsert(latest, rule)

    priced = ticks.filter(F.col("averagePrice").isNotNull())
    w = priced.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    if trigger_once:
        w = w.trigger(availableNow=True)
    return w.start()


COUNTED_TICKS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("total_volume", T.LongType()),
        T.StructField("notional", T.DoubleType()),
        T.StructField("trades", T.LongType()),
        T.StructField("seqs", T.ArrayType(T.LongType())),
        T.StructField("trade_date", T.DateType()),
    ]
)

# The feed numbers of a ticker's ticks are listed in rows of at most this many.
SEQS_PER_ROW = 1 << 18


def running_vwap_serving(
    spark: SparkSession, ticks: DataFrame, table_path: str, checkpoint: str, trigger_once: bool = False
) -> StreamingQuery:
    """Keep a serving table of running volume, notional and trades per ticker and day.

    Every tick counts once, however late or out of order it or a copy of it arrives. A micro-batch adds
    the sums of its ticks, each beside the list of the ``seq`` numbers in it, and leaves out ticks that
    are listed already. As a sum and its list are one row, a replayed batch, a batch that was stored in
    part, or a new checkpoint over the same table counts nothing twice. Of earlier batches only the lists
    of the same trade dates are read.
    """
    counted = PartitionedTable(spark, table_path, COUNTED_TICKS, "trade_date")

    def add(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            stored = counted.read().select("trade_date", "seqs").join(batch.select("trade_date").distinct(), "trade_date", "left_semi")
            known = stored.select("trade_date", F.explode("seqs").alias("seq"))
            new = batch.dropDuplicates(["trade_date", "seq"]).join(known, ["trade_date", "seq"], "left_anti")
            sums = new.groupBy("ticker", "trade_date", F.floor(F.col("seq") / SEQS_PER_ROW)).agg(
                F.sum("volume").alias("total_volume"),
                F.sum(F.col("averagePrice") * F.col("volume")).alias("notional"),
                F.count("*").alias("trades"),
                F.collect_list("seq").alias("seqs"),
            )
            counted.append(sums)
        finally:
            batch.unpersist()

    usable = ticks.filter(F.col("averagePrice").isNotNull() & F.col("volume").isNotNull())
    columns = ["seq", "ticker", "trade_date", "volume", "averagePrice"]
    w = usable.select(*columns).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    if trigger_once:
        w = w.trigger(availableNow=True)
    return w.start()


def read_running_vwap(spark: SparkSession, table_path: str) -> DataFrame:
    """The current running VWAP per ticker and day from the serving table."""
    sums = PartitionedTable(spark, table_path, COUNTED_TICKS, "trade_date").read().groupBy("ticker", "trade_date").agg(
        F.sum("total_volume").alias("total_volume"), F.sum("notional").alias("notional"), F.sum("trades").alias("trades")
    )
    vwap = F.try_divide(F.col("notional"), F.col("total_volume").cast("double")).alias("vwap")
    return sums.select("ticker", "trade_date", "total_volume", vwap, "trades")


def read_latest_price(spark: SparkSession, table_path: str) -> DataFrame:
    """The current latest price per ticker from the serving table."""
    t = PartitionedTable(spark, table_path, LATEST_PRICE, "ticker_bucket").read()
    return t.select("ticker", "trade_date", "time", "seq", "price")


def tick_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """Ticks from a Kafka topic whose values are JSON tick records, typed by the tick schema.

    Records that do not parse are dropped here; ``received_at`` defaults to
    the broker time when the record has none.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    parsed = raw.select(F.from_json(F.col("value").cast("string"), TICK).alias("t"), F.col("timestamp").alias("_broker_ts"))
    ticks = parsed.filter(F.col("t").isNotNull()).select("t.*", "_broker_ts")
    return ticks.withColumn("received_at", F.coalesce("received_at", "_broker_ts")).select(*TICK.fieldNames())


def tick_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Ticks landing as Parquet files in ``path``, read as a stream, oldest file first."""
    reader = spark.readStream.schema(TICK)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*TICK.fieldNames())
