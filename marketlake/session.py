"""Session settings for large runs.

The cluster owns the session; these are the settings the jobs are designed
around, for a launcher to apply when it builds one. Shuffle partitions are
sized from the input so that a partition holds about ``target_partition_mb``
of shuffled data, and adaptive execution then coalesces small partitions and
splits skewed ones at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(input_bytes: int | None = None, target_partition_mb: int = 256) -> dict[str, str]:
    """Spark settings for a run over ``input_bytes`` of table data."""
    partitions = 200
    if input_bytes:
        partitions = max(200, int(input_bytes // (target_partition_mb * 1024 * 1024)) + 1)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": f"{target_partition_mb}m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def build_session(app_name: str, input_bytes: int | None = None) -> SparkSession:
    """The active session as it is, or a new one with :func:`recommended_conf` applied.

    Settings given at submit time (``spark-submit --conf``) still win: the
    builder only fills in keys the launch configuration leaves unset.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    from pyspark import SparkConf

    submitted = SparkConf()
    builder = SparkSession.builder.appName(app_name)
    for key, value in recommended_conf(input_bytes).items():
        if not submitted.contains(key):
            builder = builder.config(key, value)
    return builder.getOrCreate()
