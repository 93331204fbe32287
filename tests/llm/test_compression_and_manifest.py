"""Quantized vectors and Merkle manifests against plain versions of the same rules."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import manifest, quantization


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    """Codebooks, codes and errors from all distances, for whole-number vectors in the order of their ids."""
    cut = np.split(vectors, parts, axis=1)
    books = [part[:entries].copy() for part in cut]
    for r in range(rounds + 1):
        distances = [((part[:, None] - book) ** 2).sum(axis=2) for part, book in zip(cut, books, strict=True)]
        nearest = [d.argmin(axis=1) for d in distances]
        if r < rounds:
            for part, book, near in zip(cut, books, nearest, strict=True):
                for e in set(near.tolist()):
                    book[e] = part[near == e].sum(axis=0) // (near == e).sum()
    return np.stack(books), np.stack(nearest, axis=1), sum(d.min(axis=1) for d in distances)


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(5)
    rows = [(i, random.standard_normal(12).round(1).tolist(), i % 3 or None) for i in range(600)]
    rows += [(i, rows[7][1], 1) for i in range(600, 700)]  # many copies, so that distances tie
    odd = [(1000, None, 1), (1001, [None] * 12, 1), (1002, [float("nan")] * 12, 1), (1003, [float("inf")] * 12, None)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, code int")


def test_codes_match_all_distances(vectors):
    kept = sorted(r for r in vectors.where("vec_id < 1000").collect())
    whole = np.floor(1024 * np.array([r.embedding for r in kept])).astype(int)
    books, codes, errors = plain_codes(whole, parts=4, entries=100, rounds=3)
    coded, found = quantization.quantize(vectors.withColumnRenamed("code", "label"), carry=("label",), entries=100, rounds=3)
    assert (found == books).all()
    rows = sorted(coded.collect())
    assert [(r.vec_id, r.label, r.code, r.error) for r in rows] == [
        (k.vec_id, k.code, "".join(f"{c:02x}" for c in code), error) for k, code, error in zip(kept, codes, errors, strict=True)
    ]


def test_search_tree_finds_the_lowest_nearest_entry():
    random = np.random.default_rng(8)
    for spread in (2, 40, 2**29):  # the first makes many ties; the last needs more digits than floats have
        entries, parts = random.integers(-spread, spread, (300, 3)), random.integers(-spread, spread, (500, 3))
        best = quantization.nearest_entries(quantization.AccessTree.build(entries), parts)
        distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
        assert (best.entry == distances.argmin(axis=1)).all() and (best.distance == distances.min(axis=1)).all()


def test_quantizing_odd_tables(spark, vectors):
    table = vectors.select("vec_id", "embedding")
    assert quantization.quantize(table.where("vec_id > 999"))[0].count() == 0
    few = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (None, [1.0]), (2, []), (1, [1.0, 2.0, 3.0])], table.schema)
    rows = quantization.quantize(few)[0].collect()
    assert sorted((r.vec_id or 0, r.error) for r in rows) == [(0, 0), (1, 0), (1, 0), (2, 0)]


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[bool, str]]]]:
    """The root, and for every node its siblings (None if it has none) with whether they come first."""
    level, paths = [(n, [i]) for i, n in enumerate(nodes)], [[] for _ in nodes]
    while len(level) > 1:
        above = []
        for i in range(0, len(level), 2):
            run = level[i : i + 2]
            for place, (_, below) in enumerate(run):
                for leaf in below:
                    paths[leaf].append((place == 1, run[1 - place][0] if len(run) == 2 else None))
            above.append((sha("".join(n for n, _ in run)), [leaf for _, below in run for leaf in below]))
        level = above
    return level[0][0], paths


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("block_levels", [1, 2, 10])
def test_manifest_matches_plain_trees(spark, block_levels):
    sizes = {None: 1, "": 2, "a": 37, "b": 8, "z": 1, "é": 5}  # in byte order
    rows = [(group, i if i else None, f"{group} {i}") for group, size in sizes.items() for i in range(size)]
    table = spark.createDataFrame(rows, "tree string, place long, text string").repartition(5)
    leaf = manifest.row_digest(F.col("text"))
    found = manifest.merkle_manifest(table, F.col("tree"), F.col("place"), leaf, F.struct("tree", "place", "text"), block_levels)
    checked = found.withColumn("check", manifest.check_witness(F.col("leaf"), F.col("witness")))
    found = {(r.carry.tree, r.carry.place): r for r in checked.collect()}
    assert len(found) == len(rows)

    trees = {g: plain_tree([sha(f"{len(t.encode())}:{t}") for group, _, t in rows if group == g]) for g in sizes}
    root, above = plain_tree([subroot for subroot, _ in trees.values()])
    for (subroot, paths), upper, group in zip(trees.values(), above, sizes, strict=True):
        for i, path in enumerate(paths):
            row = found[group, i or None]
            assert (row.subroot.hex(), row.root.hex(), row.check.folded) == (subroot, root, root)
            assert row.check.proof == sha("".join(node for _, node in path + upper if node))


def test_a_changed_row_leads_to_another_root(spark):
    table = spark.createDataFrame([(i, "x") for i in range(9)], "id long, text string")
    leaf = manifest.row_digest(F.col("id"), F.col("text"))
    found = manifest.merkle_manifest(table, F.lit("all"), F.col("id"), leaf, F.col("id"))
    changed = F.when(F.col("carry") == 4, manifest.row_digest(F.lit(4), F.lit("y"))).otherwise(F.col("leaf"))
    checked = found.select("carry", (manifest.check_witness(changed, F.col("witness"))["folded"] == F.lower(F.hex("root"))).alias("holds"))
    assert {r.carry for r in checked.collect() if not r.holds} == {4}
    assert manifest.merkle_manifest(table.where("false"), F.lit("all"), F.col("id"), leaf, F.col("id")).count() == 0


def test_row_digests_tell_null_from_text(spark):
    row = spark.range(1).select(manifest.row_digest(F.lit(None), F.lit("é"), F.lit(12)).alias("d")).first()
    assert row.d.hex() == sha("-2:é2:12")
