"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.workspace import delete_folder, run_dir

_landed: ContextVar[list[str] | None] = ContextVar("landed", default=None)


def documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ``documents`` table of a table folder."""
    return spark.read.parquet(f"{table_dir}/documents.parquet")


def land(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    This cuts the lineage: an executor lost later costs a re-read, not a recomputation,
    and every later use sees the same rows in the same groups.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    if (paths := _landed.get()) is not None:
        paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


def run_stages(docs: DataFrame, stages: list[tuple[str, Callable[[DataFrame], DataFrame]]]) -> DataFrame:
    """The result of ``stages``, each landed under its name before the next one reads it.

    Once a stage is stored, all that was landed before it in this run is deleted.
    """
    paths: list[str] = []
    outer = _landed.set(paths)
    try:
        for name, stage in stages:
            docs = land(stage(docs), name)
            while len(paths) > 1:
                delete_folder(docs.sparkSession, paths.pop(0))
    finally:
        _landed.reset(outer)
    return docs


def columns_of(df: DataFrame, *leave_out: str) -> list[Column]:
    """All columns but those named, whatever characters their names hold."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in df.columns if c not in leave_out]


def hash_fold(doc_id: Column, folds: int) -> Column:
    """``crc32`` of the id's decimal text, modulo ``folds``; -1 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1)).cast("int")


def bounded_sample(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """About ``most`` rows, or all if there are no more, chosen by a hash of ``keys``.

    The choice depends on the rows alone, so a rerun picks the same ones.
    """
    total = rows.count()
    if total <= most:
        return rows
    space = 1_000_000_007
    return rows.where(F.pmod(F.xxhash64(*keys, F.lit("sample")), F.lit(space)) < int(space * most / total))


def runs(keys) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal values in a sorted numpy array."""
    import numpy as np

    if len(keys):
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        yield from zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)], strict=True)
