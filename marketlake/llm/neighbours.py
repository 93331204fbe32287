"""Approximate nearest neighbours with inverted lists and an adaptive dimension scan.

Vectors get one more component that makes them equally long, so that the largest inner product
is the smallest distance, and are turned by a random rotation. Then the distance over the first
components, scaled up, estimates the whole distance. Each probed list is scanned in blocks of
columns; after each block a hypothesis test abandons the candidates whose partial distance
shows that they won't be among the nearest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import bounded_sample
from marketlake.llm.vectors import TopK, search_blocks, usable

COLUMNS = 16
# Distances held at once, which bounds a task's memory.
PAIRS_AT_ONCE = 1 << 20


@dataclass
class ListIndex:
    """Rotation and list centres for vectors of one length."""

    longest: float
    rotation: np.ndarray
    centres: np.ndarray

    def turn(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        square = (vectors**2).sum(axis=1)
        last = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(self.longest**2 - square, 0))
        return np.column_stack([vectors, last]) @ self.rotation

    def nearness(self, turned: np.ndarray) -> np.ndarray:
        return turned @ self.centres.T - (self.centres**2).sum(axis=1) / 2


def fit_index(sample: np.ndarray, longest: float, lists: int, rounds: int = 10) -> ListIndex:
    """Cluster a sample into about ``lists`` lists (fewer for fewer than 32 vectors a list)."""
    random = np.random.default_rng(7)
    width = sample.shape[1] + 1
    rotation, _ = np.linalg.qr(random.standard_normal((width, width)))
    index = ListIndex(longest, rotation, np.zeros((1, width)))
    turned = index.turn(sample)
    index.centres = turned[random.permutation(len(turned))[: max(1, min(lists, len(turned) // 32))]].copy()
    for _ in range(rounds):
        nearest = index.nearness(turned).argmax(axis=1)
        for i in np.unique(nearest):
            index.centres[i] = turned[nearest == i].mean(axis=0)
    return index


def near_pairs(
    asked: np.ndarray, turned: np.ndarray, own: np.ndarray, most: np.ndarray, k: int, error: float
) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a query and a list member that may be among the query's ``k`` nearest.

    Distances grow by blocks of columns. After each, a pair is abandoned if its distance so far, scaled up,
    is too far beyond ``most``, the query's current limit; members that all queries have abandoned go.
    """
    width, members = turned.shape[1], np.arange(len(turned))
    distance = np.where(own, np.inf, 0.0)
    for start in range(0, width, COLUMNS):
        a, t = asked[:, start : start + COLUMNS], turned[members, start : start + COLUMNS]
        distance += (a**2).sum(axis=1)[:, None] + (t**2).sum(axis=1) - 2 * (a @ t.T)
        seen = min(start + COLUMNS, width)
        if seen < width:
            limit = ((1 + error / np.sqrt(seen)) * most) ** 2 * seen / width
            distance[distance > limit[:, None]] = np.inf
            wanted = np.isfinite(distance).any(axis=0)
            members, distance = members[wanted], distance[:, wanted]
    limit = most**2
    if len(members) > k:
        limit = np.minimum(limit, np.partition(distance, k - 1, axis=1)[:, k - 1])
    slack = 1e-9 * (1 + np.where(np.isfinite(limit), limit, 0))  # for rounding, so that ties stay
    row, column = np.nonzero((distance <= (limit + slack)[:, None]) & np.isfinite(distance))
    return row, members[column]


def scan_lists(
    index: ListIndex,
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    probed: float,
    error: float = 2.1,
) -> TopK:
    """The nearest candidates of each query in its ``probed`` share of lists."""
    queries, vectors = queries.astype(float), vectors.astype(float)
    best = TopK(len(queries), k, np.float64)
    asked, turned = index.turn(queries, queries=True), index.turn(vectors)
    square = (queries**2).sum(axis=1) + index.longest**2
    own_list = index.nearness(turned).argmax(axis=1)
    count = max(1, int(np.ceil(probed * len(index.centres))))
    near_lists = np.argsort(-index.nearness(asked), axis=1)[:, :count]
    probes = np.zeros((len(queries), len(index.centres)), dtype=bool)
    np.put_along_axis(probes, near_lists, True, axis=1)
    for one in np.unique(own_list):
        members, askers = np.flatnonzero(own_list == one), np.flatnonzero(probes[:, one])
        step = max(1, PAIRS_AT_ONCE // len(members))
        for start in range(0, len(askers), step):
            rows = askers[start : start + step]
            most = np.sqrt(np.maximum(square[rows] - 2 * best.least[rows], 0))  # infinite until k are found
            own = query_ids[rows, None] == ids[members]
            row, column = near_pairs(asked[rows], turned[members], own, most, k, error)
            row, column = rows[row], members[column]
            for few in range(0, len(row), PAIRS_AT_ONCE // 8):
                r, c = row[few : few + PAIRS_AT_ONCE // 8], column[few : few + PAIRS_AT_ONCE // 8]
                best.add(r, ids[c], np.einsum("ij,ij->i", queries[r], vectors[c]))
    return best


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, lists: int = 64, probed: float = 0.8, train_rows: int = 20_000
) -> DataFrame:
    """Each query's ``k`` nearest vectors found, by largest inner product.

    Takes ``vec_id`` and ``embedding``. The lists are fitted on about ``train_rows`` vectors; every
    vector is indexed. ``probed`` is the share of lists that a query scans: embeddings without
    clusters need a large one. Vectors that are null, empty, zero, or hold a null or non-finite
    component take no part, nor do rows without an id. All vectors must have the same length.
    """
    rows = vectors.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: x.cast("double")).alias("vector")
    )
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = rows.withColumn("square", square).where("square > 0")
    longest = rows.agg(F.max("square")).first()[0]
    sample = bounded_sample(rows.select("vec_id", "vector"), ["vec_id", "vector"], train_rows).orderBy("vec_id", "vector").toPandas()
    index = fit_index(np.stack(sample.vector), float(np.sqrt(longest)), lists) if len(sample) else None
    return search_blocks(
        rows.select("vec_id", "vector"), is_query, k, lambda *blocks: scan_lists(index, *blocks, k=k, probed=probed), "double"
    )


def search_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The twenty nearest neighbours found for every embedding whose id is divisible by 20."""
    return nearest_neighbours(spark.read.parquet(f"{table_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
