"""Near-duplicate documents by SimHash fingerprints and anchor-point covering.

The codewords of the [31, 26] Hamming code are the anchors: every 31-bit string is within
one bit of one of them (the covering radius). Two 64-bit fingerprints that differ in at most
three bits differ in at most one bit of their upper or of their lower half. So each half is
sent to every anchor within radius plus one, two bits, and both fingerprints meet at an
anchor. Only fingerprints at the same anchor are compared, over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import documents, land
from marketlake.llm.components import connected_components

MOST_BITS = 3
SEED = 42


def fingerprint_text(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a whole text's word shingles, repeats included; 0 without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle + 1, 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle, len(words)) - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in spans), dtype="<u8", count=last)
    set_bits = np.zeros(64, dtype=np.int64)
    for part in range(0, last, 65_536):
        octets = hashes[part : part + 65_536].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > last, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of each whole text as a long; null and blank texts get 0."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle) for t in texts], dtype="int64")

    return fingerprint(text)


def anchors_of(half: np.ndarray) -> np.ndarray:
    """For each 31-bit string, the codewords within two bits of it: 16 columns, repeats where there are fewer.

    Bit i of a string stands for the number i + 1; the numbers of a codeword's set bits have the
    exclusive or zero. For other strings that value names the one bit that leads to the nearest codeword.
    """
    syndrome = np.zeros(len(half), dtype=np.int64)
    for i in range(31):
        syndrome ^= np.where(half >> i & 1, i + 1, 0)
    out = np.empty((len(half), 16), dtype=np.int64)
    nearest = np.where(syndrome > 0, half ^ (np.int64(1) << np.maximum(syndrome - 1, 0)), half)
    out[:] = nearest[:, None]
    column = np.ones(len(half), dtype=np.int64)
    for i in range(1, 32):
        # flipping the bits i and i ^ syndrome leads to a codeword, too
        pair = i ^ syndrome
        use = (syndrome > 0) & (pair > i) & (pair <= 31)
        rows = np.flatnonzero(use)
        out[rows, column[rows]] = half[rows] ^ (np.int64(1) << (i - 1)) ^ (np.int64(1) << (pair[rows] - 1))
        column[rows] += 1
    return out


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        for part in range(0, len(prints), 20_000):
            own = prints[part : part + 20_000]
            for side in (0, 1):
                half = (own >> (32 * side)) & 0x7FFFFFFF
                anchors = np.sort(anchors_of(half), axis=1)
                fresh = np.ones(anchors.shape, dtype=bool)
                fresh[:, 1:] = anchors[:, 1:] != anchors[:, :-1]
                cell = (anchors | np.int64(side) << 31)[fresh]
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(np.repeat(own, fresh.sum(axis=1)))], ["cell", "print"])


def _join_groups(cell: np.ndarray, prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same cell, just enough to connect what is near each other.

    ``cell`` is sorted. Rows are compared with those 1, 2, 3, ... places further on in their cell.
    """
    root = np.arange(len(cell))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return int(i)

    ends = np.searchsorted(cell, cell, side="right")
    left, right = [], []
    here, step = np.arange(len(cell)), 1
    while len(here := here[here + step < ends[here]]):
        differing = (prints[here] ^ prints[here + step]).view(np.uint64)
        near = here[np.bitwise_count(differing) <= most_bits]
        near = near[root[near] != root[near + step]]
        for i in near.tolist():
            a, b = top(i), top(i + step)
            if a != b:
                root[b] = a
                left.append(i)
                right.append(i + step)
        if len(near):
            while (up := root[root]).tobytes() != root.tobytes():
                root[:] = up
        step += 1
    return prints[left], prints[right]


def _compare(most_bits: int, most_rows: int):
    """Compare within cells, which arrive in order; cells of over ``most_rows`` rows come out as they are, to be split."""

    def rows(a: np.ndarray, b: np.ndarray, split: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.full(len(a), split))], ["a", "b", "split"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, dtype=np.int64)
        cell, prints, large = none, none, None
        for batch in batches:
            cell = np.concatenate([cell, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            if large is not None:
                stay = int(np.searchsorted(cell, large, side="right"))
                if stay:
                    yield rows(cell[:stay], prints[:stay], True)
                    cell, prints = cell[stay:], prints[stay:]
                if not len(cell):
                    continue
                large = None
            done = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            if done:
                yield from whole(cell[:done], prints[:done])
                cell, prints = cell[done:], prints[done:]
            if len(cell) > most_rows:
                large = cell[-1]
                yield rows(cell, prints, True)
                cell, prints = none, none
        if len(cell):
            yield from whole(cell, prints)

    def whole(cell: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        size = np.searchsorted(cell, cell, side="right") - np.searchsorted(cell, cell)
        if (size > most_rows).any():
            yield rows(cell[size > most_rows], prints[size > most_rows], True)
        shared = (size > 1) & (size <= most_rows)
        a, b = _join_groups(cell[shared], prints[shared], most_bits)
        yield rows(a, b, False)

    return compare


def _by_cell(cells: DataFrame) -> DataFrame:
    return cells.repartition("cell").sortWithinPartitions("cell")


def _pairs_of_pieces(cells: DataFrame, most_rows: int) -> DataFrame:
    """Smaller cells in which any two fingerprints of the same cell of ``cells`` still meet.

    A hash of the fingerprint cuts each cell into pieces of about a quarter of ``most_rows``, and each pair of pieces becomes a cell.
    """
    pieces = cells.groupBy("cell").agg(F.ceil(F.count("*") / max(most_rows // 4, 1)).alias("pieces"))
    own = F.pmod(F.xxhash64("print"), F.col("pieces")).alias("own")
    cut = cells.join(F.broadcast(pieces), "cell").select("cell", "print", own, F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("other"))
    pair = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    return cut.where("own <> other").select(pair.alias("cell"), "print")


def near_links(prints: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all different fingerprints at most three bits apart.

    ``prints`` has one long column ``print`` without repeats. A cell of more than ``most_rows``
    fingerprints is dealt out again by the four bytes of the other half, one of which must be
    equal. What is still larger, as around a text with very many near copies, is compared by pairs
    of pieces, so that no task compares an unbounded cell.
    """
    schema = "a long, b long, split boolean"
    cells = prints.select("print").mapInArrow(_to_anchors, "cell long, print long")
    found = land(_by_cell(cells).mapInArrow(_compare(MOST_BITS, most_rows), schema), "links")
    links = found.where("not split").select("a", "b")
    rest = found.where("split")
    if rest.isEmpty():
        return links
    other = F.when(F.col("a").bitwiseAND(F.lit(1 << 31)) != 0, F.col("b")).otherwise(F.shiftright("b", 32))
    pieces = F.explode(F.array([F.struct(F.lit(i).alias("at"), F.shiftright(other, 8 * i).bitwiseAND(F.lit(255)).alias("octet")) for i in range(4)]))
    finer = rest.select("a", F.col("b").alias("print"), pieces.alias("piece")).select(F.xxhash64("a", "piece.at", "piece.octet").alias("cell"), "print")
    found = land(_by_cell(finer).mapInArrow(_compare(MOST_BITS, most_rows), schema), "finer-links")
    links = links.union(found.where("not split").select("a", "b"))
    rest = found.where("split").select(F.col("a").alias("cell"), F.col("b").alias("print"))
    if rest.isEmpty():
        return links
    return links.union(_by_cell(_pairs_of_pieces(rest, most_rows)).mapInArrow(_compare(MOST_BITS, 1 << 62), schema).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most three bits.

    Takes ``doc_id`` and ``text``; returns each row's ``doc_id``, its ``fingerprint`` as 16
    hexadecimal digits, and ``component_id``, the smallest id of its group. Texts without words
    share the fingerprint zero. Null ids are never a group's smallest id; a group of null ids only
    has a null ``component_id``. Repeated rows stay repeated.
    """
    prints = land(docs.select("doc_id", simhash(F.col("text"), shingle).alias("print")), "fingerprints")
    each = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_links(each.select("print")))
    joined = each.join(groups, F.col("print") == F.col("node"), "left")
    joined = joined.select("print", "first_id", F.coalesce("component", "print").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = land(joined.join(smallest, "component").select("print", "component_id"), "components")
    return prints.join(by_print, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest id.

    Rows without an id are kept, as nothing tells them apart. Of repeated rows with the kept id one stays.
    """
    groups = near_duplicates(docs, shingle).where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    named = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    return named.join(groups, named["doc_id"] == groups["kept_id"], "left_semi").union(docs.where("doc_id is null"))


def group_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of three words."""
    return near_duplicates(documents(spark, table_dir), shingle=3)
