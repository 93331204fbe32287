"""Watching the live feeds: tickers that fall silent, and minute bars that disagree with the ticks.

Both jobs run on event time like those in :mod:`marketlake.streaming.ticks`: watermarks bound their
state, and heartbeats move them on when a feed is quiet. Results go to an appending sink such as
:func:`marketlake.streaming.ticks.write_stream`, which repeats and loses none after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import instant_to_local, local_to_instant
from marketlake.schemas import MINUTE_BAR
from marketlake.streaming.ticks import ALLOWANCE_SECONDS, on_time, with_clock, with_event_time

# Minutes of the day at which the sessions end, in exchange time.
MORNING_END, DAY_END = 11 * 60 + 30, 14 * 60 + 45
# Bars count if they are fetched within a day of their minute.
BAR_ALLOWANCE_SECONDS = 86_400


def silent_tickers_stream(ticks: DataFrame, quiet_minutes: int = 30, allowance_seconds: int = ALLOWANCE_SECONDS) -> DataFrame:
    """One alert per ticker and silence: no trade for ``quiet_minutes`` that end within the session of the last one.

    The silent ticker needs to send nothing more: a run of its ticks, each within ``quiet_minutes`` of
    the one before, is a session window, which Spark closes once the other tickers' ticks have moved the
    watermark past its end. That is when the alert comes: ``alert_at`` plus the allowance for late ticks.
    """
    t = with_event_time(ticks).where(F.col("delay_us") <= allowance_seconds * 1_000_000)
    runs = with_clock(t, "event_time", allowance_seconds + 1).groupBy("ticker", F.session_window("event_time", f"{quiet_minutes} minutes"))
    last = runs.agg(F.max(F.when(F.col("seq").isNotNull(), F.col("event_time"))).alias("last"))
    found = last.select("ticker", instant_to_local(F.col("last")).alias("last_tick"))
    found = found.withColumn("alert_at", F.col("last_tick") + F.make_dt_interval(mins=F.lit(quiet_minutes)))
    minute = F.hour("last_tick") * 60 + F.minute("last_tick")
    session_end = F.when(minute < MORNING_END, MORNING_END).otherwise(DAY_END)
    in_session = F.col("alert_at") <= F.to_date("last_tick").cast("timestamp_ntz") + F.make_dt_interval(mins=session_end)
    return found.where(F.col("last_tick").isNotNull() & in_session)


def bar_tick_check_stream(
    ticks: DataFrame, bars: DataFrame, tick_allowance_seconds: int = ALLOWANCE_SECONDS, bar_allowance_seconds: int = BAR_ALLOWANCE_SECONDS
) -> DataFrame:
    """Each ticker's minutes with the volume of the history service's bar and that of the live ticks.

    A minute is settled, and comes out once, when neither a tick nor a bar of it can count any more: the
    watermark is that of the slower side. Until then the state holds two volumes per minute, and the
    numbers of the ticks counted. Of a minute's bars the one fetched last counts. ``status`` is
    ``bar_only`` or ``tick_only`` if one side has nothing, ``match`` for equal volumes, else ``mismatch``.

    A bar without a ticker is a heartbeat.
    """
    traded = on_time(ticks, tick_allowance_seconds).select(
        "ticker", "event_time", F.col("seq").isNotNull().alias("is_tick"), F.lit(False).alias("is_bar"), "volume", F.lit(None).cast("timestamp").alias("fetched_at")
    )
    fetched = bars.select("ticker", local_to_instant("time").alias("event_time"), F.col("fetched_at").alias("received_at"), "volume")
    in_time = F.unix_micros("received_at") - F.unix_micros("event_time") <= bar_allowance_seconds * 1_000_000
    fetched = with_clock(fetched.where(in_time), "event_time", bar_allowance_seconds + 1).select(
        "ticker", "event_time", F.lit(False).alias("is_tick"), F.col("ticker").isNotNull().alias("is_bar"), "volume", F.col("received_at").alias("fetched_at")
    )
    minutes = traded.union(fetched).groupBy("ticker", F.window("event_time", "1 minute")).agg(
        F.max(F.when(F.col("is_bar"), F.struct("fetched_at", "volume"))).alias("bar"),
        F.sum(F.when(F.col("is_tick"), F.col("volume"))).alias("tick_volume"),
        F.count(F.when(F.col("is_tick"), 1)).alias("ticks"),
    )
    found = minutes.where(F.col("bar").isNotNull() | (F.col("ticks") > 0)).select(
        "ticker", instant_to_local(F.col("window.start")).alias("minute"), F.col("bar.volume").alias("bar_volume"), "tick_volume",
        F.when(F.col("ticks") == 0, "bar_only").when(F.col("bar").isNull(), "tick_only")
        .when(F.col("bar.volume") == F.col("tick_volume"), "match").otherwise("mismatch").alias("status"),
    )
    return found


def bar_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Minute bars landing as Parquet files in ``path``, read as a stream, oldest file first."""
    reader = spark.readStream.schema(MINUTE_BAR)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*MINUTE_BAR.fieldNames())
