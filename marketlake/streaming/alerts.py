"""Price alerts over the tick stream: trades far from the ticker's previous close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions import pct_change
from marketlake.operators.equity import by_company
from marketlake.sources.upserts import PartitionedTable
from marketlake.workspace import run_dir

# Daily bars are in thousands, ticks in units.
BAR_PRICE_UNIT = 1000

PRICE_ALERT = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("prev_close", T.DoubleType()),
        T.StructField("move", T.DoubleType()),
        T.StructField("trade_date", T.DateType()),
    ]
)


def far_ticks(ticks: DataFrame, spans: DataFrame, threshold: float) -> DataFrame:
    """Ticks whose price is ``threshold`` percent or more from the previous close.

    ``spans`` says which close counts from the day after ``date`` up to ``until``. It is matched with
    the few ticker-days at hand, not with every tick.
    """
    days = ticks.select("ticker", "trade_date").distinct()
    counts = (F.col("ticker") == F.col("company")) & (F.col("trade_date") > F.col("date"))
    counts = counts & (F.col("until").isNull() | (F.col("trade_date") <= F.col("until")))
    previous = days.join(spans, counts).select("ticker", "trade_date", (F.col("close") * BAR_PRICE_UNIT).alias("prev_close"))
    moved = ticks.withColumnRenamed("averagePrice", "price").join(previous, ["ticker", "trade_date"])
    moved = moved.withColumn("move", pct_change(F.col("prev_close"), F.col("price")))
    rounded = F.round("move", 4)
    direction = F.when(rounded >= threshold, "up").when(rounded <= -threshold, "down")
    return moved.withColumn("direction", direction).where("direction is not null")


def price_alerts_serving(
    spark: SparkSession,
    ticks: DataFrame,
    closes: DataFrame,
    table_path: str,
    checkpoint: str,
    threshold: float = 5.0,
    trigger_once: bool = False,
) -> StreamingQuery:
    """Raise one alert per ticker, trade date and direction, in the micro-batch that holds its first far tick.

    ``closes`` has one ``close`` per ``company`` and ``date``. It is read when the job starts, so
    start the job anew once a day's closes are known. A micro-batch adds only alerts that the table
    doesn't hold yet: a replayed batch, or a new checkpoint over the same table, repeats none. Within a
    batch the tick received first counts, then the smallest ``seq``. Late ticks count as well.
    """
    table = PartitionedTable(spark, table_path, PRICE_ALERT, "trade_date")
    known_closes = run_dir(spark, "closes")
    closes.withColumn("until", F.lead("date").over(by_company())).write.parquet(known_closes)
    spans = spark.read.parquet(known_closes)
    key = ["ticker", "trade_date", "direction"]

    def add(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            first = F.min(F.struct("received_at", "seq", "price", "prev_close", "move")).alias("first")
            alerts = far_ticks(batch, spans, threshold).groupBy(*key).agg(first).select(*key, "first.*")
            raised = table.read().join(batch.select("trade_date").distinct(), "trade_date", "left_semi")
            table.append(alerts.join(raised.select(*key), key, "left_anti"))
        finally:
            batch.unpersist()

    priced = ticks.where("averagePrice is not null").select("ticker", "trade_date", "seq", "received_at", "averagePrice")
    w = priced.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    if trigger_once:
        w = w.trigger(availableNow=True)
    return w.start()


def read_price_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """All alerts raised so far."""
    alerts = PartitionedTable(spark, table_path, PRICE_ALERT, "trade_date").read()
    return alerts.select("ticker", "trade_date", "direction", "seq", "received_at", "price", "prev_close", "move")
