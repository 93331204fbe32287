"""Sinks: overwrite replaces, and a replayed stream batch adds nothing."""

from __future__ import annotations

import os

from marketlake.schemas import TOPIC_RECORD
from marketlake.sources.tables import read_table


def drop_last_commit(checkpoint: str) -> int:
    """Remove the newest commit entry of a stream checkpoint, so its last batch runs again."""
    commits = sorted(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
    last = commits[-1]
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
    return last


def test_run_dirs_live_under_the_checkpoint_folder(spark):
    from marketlake.workspace import run_dir, shared_dir

    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert shared_dir(spark) == base.rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark) + "/job-")
