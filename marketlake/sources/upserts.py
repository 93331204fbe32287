"""Keyed tables maintained by merging batches into partitioned Parquet folders.

A :class:`PartitionedTable` is partitioned by one column: a day for tables
that grow with time (one row per ticker and minute or day), a hash bucket of
the key for tables that do not (one row per ticker). A merge reads only the
partitions the batch touches (partition pruning through a semi-join),
applies the caller's merge rule, lands the result for a moment in the shared
checkpoint folder and overwrites just those partitions, so its cost follows
the batch, not the table, and no copies pile up.

With a table format that supports ``MERGE INTO`` the same merge rules can
run as one statement; the rules live in the callers (:class:`CuratedTable`,
the serving tables of the streaming jobs).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.workspace import landed


def merge_by_priority(
    stored: DataFrame, incoming: DataFrame, keys: list[str], order: list[str], values: list[str]
) -> DataFrame:
    """Keep one row per key: the largest ``order`` struct, stored rows winning ties.

    ``order`` columns rank versions (e.g. ``fetched_at``); a stored row is
    replaced only by an incoming row that ranks strictly higher. Among
    incoming rows of equal rank the values decide, so the result never
    depends on row order.
    """
    tagged = stored.withColumn("_stored", F.lit(1)).unionByName(incoming.withColumn("_stored", F.lit(0)))
    rest = [c for c in values if c not in order]
    best = tagged.groupBy(*keys).agg(F.max(F.struct(*order, "_stored", *rest)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in [*order, *rest]])


class PartitionedTable:
    """A keyed table partitioned by one column, upserted a few partitions at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partition: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition = partition

    def _stored(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def read(self) -> DataFrame:
        """The whole table (empty if nothing was merged yet)."""
        stored = self._stored()
        return stored if stored is not None else self.spark.createDataFrame([], self.schema)

    def append(self, rows: DataFrame) -> None:
        """Add rows to their partitions, leaving the stored ones as they are."""
        named = rows.select(*self.schema.fieldNames())
        named.hint("rebalance", self.partition).write.mode("append").partitionBy(self.partition).parquet(self.path)

    def upsert(self, incoming: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the partitions ``incoming`` touches with ``merge(their stored rows, incoming)``.

        ``merge`` must return rows of the table schema for exactly those partitions.
        """
        stored = self._stored()
        if stored is None:
            self._replace(merge(self.spark.createDataFrame([], self.schema), incoming))
            return
        touched = incoming.select(self.partition).distinct()
        merged = merge(stored.join(touched, self.partition, "left_semi"), incoming)
        # The merged partitions are read from the folder that the write replaces, so they are stored elsewhere first.
        with landed(merged, "merged") as rows:
            self._replace(rows)

    def _replace(self, rows: DataFrame) -> None:
        """Overwrite the partitions that ``rows`` belong to."""
        (
            rows.select(*self.schema.fieldNames())
            .hint("rebalance", self.partition)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition)
            .parquet(self.path)
        )


class CuratedTable(PartitionedTable):
    """Minute bars curated to the latest fetched version of each (ticker, time).

    Partitioned by the bar's day. Merge rule: update a stored bar only when
    the incoming ``fetched_at`` is later; insert keys not yet present; exact
    repeats count once. Merging a batch twice, or batches in another order,
    gives the same table.
    """

    KEYS = ["ticker", "time"]
    VALUES = ["open", "high", "low", "close", "volume"]

    def __init__(self, spark: SparkSession, path: str):
        from pyspark.sql import types as T

        from marketlake.schemas import MINUTE_BAR

        schema = T.StructType([*MINUTE_BAR.fields, T.StructField("bar_date", T.DateType())])
        super().__init__(spark, path, schema, "bar_date")

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch of fetched bars into the table."""
        incoming = batch.select(*self.schema.fieldNames()[:-1]).withColumn("bar_date", F.to_date("time"))

        def rule(stored: DataFrame, inc: DataFrame) -> DataFrame:
            keys = [*self.KEYS, "bar_date"]
            return merge_by_priority(stored, inc, keys, ["fetched_at"], self.VALUES)

        self.upsert(incoming, rule)
