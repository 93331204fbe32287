"""Shared folders for job outputs, stream checkpoints and lineage cuts.

On a cluster every executor must see these folders, so they live under the
folder the cluster names in ``spark.checkpoint.dir``. Only when a session
has none set (a local session, as in tests) does the library make one of its
own in the local temporary folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session without one gets a temporary folder; on a cluster that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="marketlake-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the same run got from ``run_dir``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def landed(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as stored in a fresh shared folder, which is deleted after the block.

    If the block fails, the folder stays: it may hold the only copy of rows that were being replaced.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    delete_folder(spark, path)
