"""Search of vectors in blocks: each block of queries meets each block of candidates in one task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score {score}"


class TopK:
    """The best ``k`` candidates of each query so far: highest score first, ties to the smaller id."""

    def __init__(self, queries: int, k: int, dtype: type) -> None:
        self.k = k
        self.query, self.id, self.score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype)
        self.least = np.full(queries, -np.inf)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        if not len(query):
            return
        query, ids = np.concatenate([self.query, query]), np.concatenate([self.id, ids])
        score = np.concatenate([self.score, score])
        order = np.lexsort((ids, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        keep = place < self.k
        self.query, self.id, self.score = query[keep], ids[order][keep], score[order][keep]
        last = place[keep] == self.k - 1
        self.least[self.query[last]] = self.score[last]


def usable(vector: Column) -> Column:
    """True for vectors that are not null or empty and hold only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def search_blocks(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], TopK],
    score_type: str,
    query_rows: int = 4096,
    candidate_rows: int = 16_384,
) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` holds ``vec_id`` and ``vector``. ``search`` gets query ids and vectors and
    candidate ids and vectors of one pair of blocks. The block sizes bound a task's memory.
    Only vectors of the same length meet. Rows that repeat an id and its vector count once.
    """
    vectors = vectors.where("vec_id is not null").distinct().withColumn("query", is_query).withColumn("width", F.size("vector"))
    rows, queries = vectors.agg(F.count("*"), F.count(F.when(F.col("query"), 1))).first()
    parts, query_parts = max(16, -(-rows // candidate_rows)), max(1, -(-queries // query_rows))
    spread = F.xxhash64("vec_id", "vector", F.lit("block"))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    own = vectors.select("vec_id", "vector", "width", F.pmod(spread, F.lit(parts)).cast("int").alias("part"), every(query_parts).alias("query_part"))
    asked = vectors.where("query").select("vec_id", "vector", "width", F.pmod(spread, F.lit(query_parts)).cast("int").alias("query_part"), every(parts).alias("part"))

    def meet(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(candidates):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = queries.vec_id.to_numpy()
        best = search(ids, np.stack(queries.vector), candidates.vec_id.to_numpy(), np.stack(candidates.vector))
        return pd.DataFrame({"query_id": ids[best.query], "vec_id": best.id, "score": best.score})

    keys = ["width", "query_part", "part"]
    found = asked.groupBy(*keys).cogroup(own.groupBy(*keys)).applyInPandas(meet, FOUND.format(score=score_type))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
