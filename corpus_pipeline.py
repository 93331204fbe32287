"""A training corpus from raw documents: filter, deduplicate, trim, mix and pack.

Each stage takes the session, the documents that the stage before it left, and the table folder,
and returns a DataFrame that is stored before the next stage reads it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import documents, run_stages
from marketlake.llm.mixing import take_mix
from marketlake.llm.packing import byte_tokenizer, pack
from marketlake.llm.simhash import keep_one_of_each
from marketlake.llm.suffixes import without_repeats
from marketlake.llm.toxicity import toxicity_score, train_on_tables

TOXIC_FROM = 0.3


def recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as the texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    model = train_on_tables(spark, sf_dir)
    return docs.where(toxicity_score(model, F.col("text")) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly equal SimHash fingerprints."""
    return keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once."""
    return recounted(without_repeats(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask."""
    return recounted(take_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, placed in training sequences."""
    return pack(docs, byte_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a table folder."""
    stages = [(name.replace(" ", "-"), partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_stages(documents(spark, sf_dir), stages)
