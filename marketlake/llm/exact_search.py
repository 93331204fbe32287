"""Exact top-k inner products with norm-sorted candidates and rotated partial sums.

Within each block the candidates are taken in order of descending length. A singular value
decomposition rotates the vectors so that the first components hold most of their length. Partial
sums grow by blocks of components, as matrix products. A partial sum plus the product of the
remaining lengths (Cauchy-Schwarz) bounds a score from above; only pairs whose bound still
reaches the query's current k-th score in the end are computed in whole numbers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.vectors import TopK, search_blocks, usable

CHUNK = 512
BLOCKS = 4  # of components


def possible_pairs(asked: np.ndarray, turned: np.ndarray, own: np.ndarray, least: np.ndarray, k: int, slack: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a query and a candidate whose score may reach both ``least`` and the ``k`` highest here.

    ``own`` marks pairs to leave out; ``slack`` is each query's allowance for rounding.
    """
    width, members = turned.shape[1], np.arange(len(turned))
    least = (least - slack)[:, None]
    partial = np.where(own, -np.inf, 0.0)
    step = -(-width // BLOCKS)
    for start in range(0, width, step):
        end = start + step
        partial += asked[:, start:end] @ turned[members, start:end].T
        if end < width and np.isfinite(least).any():
            rest = np.outer(np.linalg.norm(asked[:, end:], axis=1), np.linalg.norm(turned[members, end:], axis=1))
            wanted = (partial + rest >= least).any(axis=0)
            members, partial = members[wanted], partial[:, wanted]
    if len(members) > k and not np.isfinite(least).all():
        highest = np.partition(partial, len(members) - k, axis=1)[:, len(members) - k]
        least = np.maximum(least, (highest - 2 * slack)[:, None])
    row, column = np.nonzero((partial >= least) & np.isfinite(partial))
    return row, members[column]


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> TopK:
    """The ``k`` highest integer inner products of each query with vectors of another id."""
    best = TopK(len(queries), k, np.int64)
    length = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    order = np.argsort(-length, kind="stable")
    ids, vectors, length = ids[order], vectors[order], length[order]
    real = vectors.astype(float)
    _, axes = np.linalg.eigh(real.T @ real)
    turned, asked = real @ axes[:, ::-1], queries.astype(float) @ axes[:, ::-1]
    asked_length = np.sqrt((asked**2).sum(axis=1))
    slack = 1e-9 * asked_length * (length[0] if len(length) else 0) + 1e-6  # for rounding
    for start in range(0, len(ids), CHUNK):
        part = slice(start, start + CHUNK)
        live = np.flatnonzero(asked_length * length[start] + slack >= best.least)
        if not len(live):
            break
        own = query_ids[live, None] == ids[part]
        row, column = possible_pairs(asked[live], turned[part], own, best.least[live], k, slack[live])
        row, column = live[row], column + start
        for few in range(0, len(row), 200_000):
            r, c = row[few : few + 200_000], column[few : few + 200_000]
            best.add(r, ids[c], np.einsum("ij,ij->i", queries[r], vectors[c]))
    return best


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """Each query's ``k`` highest integer inner products with all other vectors.

    Takes ``vec_id`` and ``embedding``. Each component x becomes floor(``scale`` * x); the sums must
    fit a long. Vectors that are null, empty or hold a null or non-finite component take no part,
    nor do rows without an id. Ties go to the smaller id.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
    return search_blocks(rows, is_query, k, lambda *blocks: best_products(*blocks, k=k), "long")


def search_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five highest scores for every embedding whose id is divisible by 50."""
    return exact_top_k(spark.read.parquet(f"{table_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
