"""Reading the market tables from a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory of part files). Readers pass the table's declared
schema, so no inference pass runs and column pruning and filter pushdown
reach the Parquet scan.
"""

from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas

TABLE_SCHEMAS = {
    "instruments": schemas.INSTRUMENT,
    "feed_responses": schemas.FEED_RESPONSE,
    "topic_messages": schemas.TOPIC_RECORD,
    "topic_backlog": schemas.TOPIC_RECORD,
    "equity_bars_raw": schemas.RAW_EQUITY_BAR,
    "ticks": schemas.TICK,
    "minute_bars": schemas.MINUTE_BAR,
}


def table_path(table_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``table_dir``."""
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``table_dir`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(table_dir, name))


def table_stream_path(table_dir: str, name: str) -> str:
    """A path that a file stream can read table ``name`` from, whether it is one file or a folder.

    A file stream needs a folder or a glob; the brace glob matches exactly
    the table's own entry.
    """
    return f"{table_dir.rstrip('/')}/{{{name}.parquet}}"
