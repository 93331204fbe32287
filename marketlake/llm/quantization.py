"""Product quantization of vectors, with a near-neighbour access tree over each codebook.

Vectors of whole numbers are cut into equal parts, and each part is replaced by the nearest entry
of a codebook that a few rounds of clustering adapt to all vectors. The tree finds that entry: some
entries serve as split points, each with the others that are nearest to it below it. For every pair
of split point and subtree the tree knows the range of distances between them, so the distances of
a part to the split points rule out whole subtrees. All arithmetic that decides is on whole numbers:
codes don't depend on rounding, nor on how Spark divides the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import land
from marketlake.llm.vectors import usable

SPLIT_POINTS = 12
SALTS = 32


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole-number vectors; they must fit a long."""
    largest = max((int(np.abs(x).max()) for x in (parts, entries) if x.size), default=0)
    if parts.shape[1] * (2 * largest) ** 2 < 1 << 53:  # floats hold all the sums exactly
        a, b = parts.astype(float), entries.astype(float)
        return ((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T)).astype(np.int64)
    return np.stack([((parts - e) ** 2).sum(axis=1) for e in entries], axis=1)


@dataclass
class Nearest:
    """The nearest entry of each part found so far; ties go to the lower number."""

    distance: np.ndarray
    entry: np.ndarray

    def update(self, rows: np.ndarray, distances: np.ndarray, numbers: np.ndarray) -> None:
        place = distances.argmin(axis=1)  # the first of equal ones, and numbers ascend
        distance, entry = distances[np.arange(len(rows)), place], numbers[place]
        better = (distance < self.distance[rows]) | ((distance == self.distance[rows]) & (entry < self.entry[rows]))
        self.distance[rows[better]], self.entry[rows[better]] = distance[better], entry[better]


@dataclass
class AccessTree:
    """A tree over the entries ``numbers`` of a codebook."""

    entries: np.ndarray
    numbers: np.ndarray
    children: list[AccessTree] = field(default_factory=list)
    least: np.ndarray = field(default_factory=lambda: np.empty(0))  # distances from each child (row) to each split point
    most: np.ndarray = field(default_factory=lambda: np.empty(0))

    @classmethod
    def build(cls, entries: np.ndarray, numbers: np.ndarray | None = None) -> AccessTree:
        numbers = np.arange(len(entries)) if numbers is None else numbers
        if len(numbers) <= 2 * SPLIT_POINTS:
            return cls(entries[numbers], numbers)
        own = entries[numbers]
        chosen = [0]
        nearest = squared_distances(own, own[:1])[:, 0]
        if not nearest.any():
            return cls(own, numbers)
        while len(chosen) < SPLIT_POINTS and nearest.max() > 0:  # each split point is far from the earlier ones
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squared_distances(own, own[chosen[-1:]])[:, 0])
        chosen = np.sort(chosen)
        distances = squared_distances(own, own[chosen])
        below = np.delete(np.arange(len(numbers)), chosen)
        nearest = distances[below].argmin(axis=1)
        groups = [below[nearest == i] for i in range(len(chosen))]
        groups = [g for g in groups if len(g)]
        return cls(
            own[chosen],
            numbers[chosen],
            [cls.build(entries, numbers[g]) for g in groups],
            np.sqrt([distances[g].min(axis=0) for g in groups]),
            np.sqrt([distances[g].max(axis=0) for g in groups]),
        )

    def search(self, parts: np.ndarray, rows: np.ndarray, best: Nearest) -> None:
        """Improve ``best`` for the given rows of ``parts``."""
        squares = squared_distances(parts[rows], self.entries)
        best.update(rows, squares, self.numbers)
        distances = np.sqrt(squares)
        for child, least, most in zip(self.children, self.least, self.most, strict=True):
            reach = np.sqrt(best.distance[rows])[:, None]
            slack = 1e-9 * (1 + distances + reach)  # so that rounding never rules out a tie
            near = ((distances - reach <= most + slack) & (distances + reach >= least - slack)).all(axis=1)
            if near.any():
                child.search(parts, rows[near], best)


def nearest_entries(tree: AccessTree, parts: np.ndarray) -> Nearest:
    """The nearest entry of each part and its squared distance."""
    best = Nearest(np.full(len(parts), np.iinfo(np.int64).max), np.full(len(parts), np.iinfo(np.int64).max))
    if len(parts):
        tree.search(parts, np.arange(len(parts)), best)
    return best


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Rows of whole numbers from a list column, with zeros after the shorter ones."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def entry_sums(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """For every entry of every part: the sum of the parts assigned to it, followed by their count.

    Each task adds up its own rows first, so what is shuffled and collected follows the codebooks' size.
    """
    parts, entries, size = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [AccessTree.build(b) for b in books]
        sums = np.zeros((parts, entries, size + 1), dtype=np.int64)
        for batch in batches:
            rows = matrix(batch.column(0), parts * size)
            counted = np.ones((len(rows), 1), dtype=np.int64)
            for p, tree in enumerate(trees):
                own = rows[:, p * size : (p + 1) * size]
                np.add.at(sums[p], nearest_entries(tree, own).entry, np.hstack([own, counted]))
        cells = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*cells, sums[cells])], ["part", "entry", "place", "total"])

    added = vectors.select("vector").mapInArrow(add, "part long, entry long, place long, total long")
    out = np.zeros((parts, entries, size + 1), dtype=np.int64)
    for r in added.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect():
        out[r.part, r.entry, r.place] = r.total
    return out


def fit_codebooks(vectors: DataFrame, width: int, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, component) adapted to all ``vectors`` (``vec_id`` and whole-number ``vector``)."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").toArrow()
    start = matrix(first.column(0).combine_chunks(), width) if first.num_rows else np.zeros((0, width), dtype=np.int64)
    books = np.stack(np.split(start, parts, axis=1)).copy()
    for _ in range(rounds if len(start) else 0):
        sums = entry_sums(vectors, books)
        used = sums[:, :, -1] > 0
        books[used] = sums[used][:, :-1] // sums[used][:, -1:]
    return books


def quantize(
    vectors: DataFrame, carry: tuple[str, ...] = (), parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, np.ndarray]:
    """Codes for all usable vectors, and the codebooks they refer to.

    Takes ``vec_id`` and ``embedding``. Each component x becomes floor(``scale`` * x); sums of squares
    must fit a long. The codebooks start as the parts of the ``entries`` vectors with the smallest ids
    (null ids last, ties by vector). Each round assigns every part to its nearest entry, the lower one
    of equals, and moves each used entry to the floor of its parts' mean.

    The rows have ``vec_id``, the columns named in ``carry``, ``code`` (two hex digits a part, more for
    codebooks of over 256 entries) and ``error``, the squared distances between parts and entries added
    up. Vectors that are null or hold a null or non-finite component have no row; an empty vector
    counts as zeros, as do missing components of vectors shorter than the longest. Repeated rows stay.
    """
    embedding = F.col("embedding")
    kept = vectors.where(usable(embedding) | (F.size(embedding) == 0))
    whole = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = land(kept.select("vec_id", whole.alias("vector"), F.struct(F.lit(0), *carry).alias("carried")), "vectors")
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // parts) * parts
    books = fit_codebooks(rows, width, parts, entries, rounds)
    size, digits = width // parts, max(2, len(f"{max(entries - 1, 0):x}"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [AccessTree.build(b) for b in books]
        for batch in batches:
            own = matrix(batch.column(2), width)
            found = [nearest_entries(t, own[:, p * size : (p + 1) * size]) for p, t in enumerate(trees)]
            codes = ["".join(f"{e:0{digits}x}" for e in row) for row in zip(*[f.entry.tolist() for f in found], strict=True)]
            columns = [batch.column(0), batch.column(1), pa.array(codes, pa.string()), pa.array(sum(f.distance for f in found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "carried", "code", "error"])

    schema = rows.select("vec_id", "carried").schema.add("code", "string").add("error", "long")
    coded = rows.select("vec_id", "carried", "vector").mapInArrow(encode, schema)
    return coded.select("vec_id", *[F.col("carried")[c].alias(c) for c in carry], "code", "error"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and that of all vectors with its label."""
    coded, books = quantize(spark.read.parquet(f"{table_dir}/embeddings.parquet"), carry=("label",))
    coded = land(coded, "codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    # A label may hold most rows, so each label's total meets them in several places.
    totals = totals.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = coded.withColumn("salt", F.pmod(F.xxhash64("vec_id", "code"), F.lit(SALTS)).cast("int"))
    joined = salted.join(totals, salted["label"].eqNullSafe(totals["of"]) & (salted["salt"] == totals["salt"]))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
