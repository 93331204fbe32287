"""JSON file sources and sinks.

Bar files arrive either as one multi-line JSON array per file or as JSON
Lines. Multi-line files cannot be split, so a folder of many files is the
shape to use at scale; JSON Lines splits at any size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_json_typed(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Read JSON records with a given schema (no inference pass)."""
    return spark.read.schema(schema).option("multiLine", multi_line).json(path)


def read_json_inferred(spark: SparkSession, path: str, multi_line: bool = True, as_text: bool = False) -> DataFrame:
    """Read JSON records, inferring the schema (one extra pass over the input).

    ``as_text`` keeps plain values as the text that the file holds.
    """
    return spark.read.option("multiLine", multi_line).option("primitivesAsString", as_text).json(path)


def export_json(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """Write a table as JSON Lines, writing NULL fields explicitly.

    ``compression`` is a codec such as ``gzip``, which Spark's reader tells by the file names.
    """
    df.write.mode(mode).option("ignoreNullFields", False).json(path, compression=compression)


def write_by_key(df: DataFrame, key: str, path: str, mode: str = "errorifexists") -> None:
    """Store rows in one folder per distinct ``key`` value, as JSON, in one write.

    Rows with a NULL key are not written. The folders are named
    ``<key>_value=<value>`` (Spark escapes characters such as ``/``), and the
    rows keep ``key`` in the files themselves, so reading any folder back
    returns the key exactly as given: ``"007"`` stays text, and the empty
    string keeps its own folder instead of turning into NULL. Rows are
    rebalanced by the key first, so a folder is written by few tasks rather
    than by every input partition, while adaptive execution splits a hot key
    over several tasks instead of one. The write fails if ``path`` exists
    unless ``mode`` says otherwise.
    """
    folder = partition_column(key)
    (
        df.filter(F.col(key).isNotNull())
        .withColumn(folder, F.col(key))
        .hint("rebalance", folder)
        .write.mode(mode)
        .option("ignoreNullFields", False)
        .partitionBy(folder)
        .json(path)
    )


def partition_column(key: str) -> str:
    """Name of the folder column that :func:`write_by_key` partitions by."""
    return f"{key}_value"


def read_by_key(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_by_key` (all of it, or one key's folder).

    Only the schema's columns are returned; the key comes from the files, not
    from the folder name.
    """
    return spark.read.schema(schema).json(path).select(*schema.fieldNames())
