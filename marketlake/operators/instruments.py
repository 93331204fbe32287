"""The instrument list: lookups of listed equities and coins by ticker or name.

The list grows with the number of instruments, not with market data, so it
is small next to ticks and bars; joins against it still leave the strategy
to the planner, which broadcasts it only below the measured-size threshold.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.workspace import run_dir


def company_types(instruments: DataFrame) -> DataFrame:
    """One ``(ticker, company_type)`` row per ticker.

    Should a ticker be listed twice, the instrument with the smallest id
    decides, so joins never multiply rows.
    """
    return (
        instruments.filter(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.min_by("company_type", "instrument_id").alias("company_type"))
    )


def comparable(ticker: Column) -> Column:
    """A ticker without surrounding spaces and with A to Z in upper case."""
    return F.translate(F.trim(ticker), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def with_deletions(text: Column, most: int) -> Column:
    """``text`` and every text that is left after deleting up to ``most`` of its characters."""

    def one_less(t: Column) -> Column:
        places = F.when(F.length(t) > 0, F.sequence(F.lit(1), F.length(t))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    found = level = F.array(text)
    for _ in range(most):
        level = F.array_distinct(F.flatten(F.transform(level, one_less)))
        found = F.concat(found, level)
    return F.array_distinct(found)


def likely_instruments(values: DataFrame, instruments: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each ``value``, the instruments whose ticker is nearest by insertions, deletions and replacements.

    Only those at most ``max_distance`` away count; ties all appear. Two texts that near share a text left
    after as many deletions from both, so an equality join on those finds all pairs, and only its
    matches are measured. Short rests are shared by very many texts, so each distance is tried only for
    the texts that have nothing nearer. Values longer than any such ticker are left out before that.
    """
    spark, base = values.sparkSession, run_dir(values.sparkSession, "likely_instruments")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    listed = instruments.where("ticker is not null").select("instrument_id", "ticker", comparable(F.col("ticker")).alias("listed")).distinct()
    texts = listed.select("listed").distinct()
    longest = listed.agg(F.max(F.length("listed")).alias("longest"))
    asked = values.select("value", comparable(F.col("value")).alias("asked")).distinct().join(F.broadcast(longest))  # one row
    asked = stored(asked.where(F.length("asked") <= F.col("longest") + max_distance).select("value", "asked"), "asked")
    left, found = asked.select("asked").distinct(), []
    for distance in range(max_distance + 1):
        rests = left.select("asked", F.explode(with_deletions(F.col("asked"), distance)).alias("rest"))
        pairs = rests.join(texts.select("listed", F.explode(with_deletions(F.col("listed"), distance)).alias("rest")), "rest")
        near = pairs.where(F.levenshtein("asked", "listed") == distance).select("asked", "listed").distinct()
        found.append(stored(near.withColumn("distance", F.lit(distance)), f"distance_{distance}"))
        left = left.join(found[-1], "asked", "left_anti")
    nearest = reduce(DataFrame.unionByName, found)
    return asked.join(nearest, "asked").join(listed, "listed").select("value", "instrument_id", "ticker", "distance")
