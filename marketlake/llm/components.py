"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import land


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each node that has a link, as ``node`` and ``component``, its smallest node.

    ``links`` has the long columns ``a`` and ``b``. Alternating steps move every link to the
    smallest neighbour of its ends, which needs a number of rounds that grows with the logarithm
    of the component size. Each step is written to the shared folder, so that joins start from
    plain tables, where Spark can split the partition of a node with very many links.
    """
    links = links.where("a <> b")
    edges = land(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := _signature(edges)) != before:
        before = now
        edges = _toward_smallest(_toward_smallest(edges, larger=True), larger=False)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _toward_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else its smaller) neighbours to the smallest node beside it."""
    around = edges.union(edges.select("b", "a")).toDF("node", "other") if larger else edges.toDF("node", "other")
    smallest = around.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    smallest = land(smallest, "smallest")
    moved = around.where("other > node") if larger else around.union(smallest.select("node", "node"))
    moved = moved.join(smallest, "node").where("other <> low").select(F.col("other").alias("a"), F.col("low").alias("b"))
    return land(moved.distinct(), "links")
