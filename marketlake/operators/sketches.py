"""Counts of distinct tickers over any period, from one small stored sketch per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.sources.upserts import PartitionedTable

# 2^14 registers keep the standard error at 0.8 % in at most 16 KB.
REGISTERS_LOG2 = 14

DAY_SKETCH = T.StructType([T.StructField("tickers", T.BinaryType()), T.StructField("trade_date", T.DateType())])


class TickerSketches:
    """A table with one sketch of the tickers traded per day, which merge without the ticks."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, DAY_SKETCH, "trade_date")

    def add(self, ticks: DataFrame) -> None:
        """Add ticks of new or stored days; adding the same ones again changes nothing."""
        days = ticks.where("trade_date is not null").groupBy("trade_date").agg(F.hll_sketch_agg("ticker", F.lit(REGISTERS_LOG2)).alias("tickers"))

        def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
            both = stored.unionByName(new.select(*stored.columns))
            return both.groupBy("trade_date").agg(F.hll_union_agg("tickers").alias("tickers")).select(*stored.columns)

        self.table.upsert(days, merge)

    def periods(self) -> DataFrame:
        """The estimated number of tickers traded from each stored day to each later one, both included.

        The sketches from a first day on merge one by one, so every period costs one step.
        """
        days = self.table.read()
        firsts = days.select(F.col("trade_date").alias("first_day"))
        spans = firsts.join(days, F.col("first_day") <= F.col("trade_date"))
        upto = Window.partitionBy("first_day").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
        merged = spans.select("first_day", F.col("trade_date").alias("last_day"), F.hll_union_agg("tickers").over(upto).alias("tickers"))
        # A sketch that was never merged is estimated by the order in which it was filled. Merging each
        # with itself leaves its registers alone, which are the same however the days were added.
        estimate = F.hll_sketch_estimate(F.hll_union("tickers", "tickers")).cast("double")
        return merged.select("first_day", "last_day", estimate.alias("distinct_tickers"))
