"""Merkle manifests: one root hash for a dataset, and for every row a witness that ties it to the root.

Rows of a group are the leaves of a tree in a fixed order, and the groups' subroots are the leaves of
another. Leaves are appended one by one: each attaches an empty witness to a new open subtree, and
whenever two subtrees of the same height are complete they join, which extends the witnesses of both
by the other's node. Blocks of a bounded number of leaves are grown side by side by many tasks; the
blocks' roots are then appended in the same way, and their witnesses extend those of their leaves.
"""

from __future__ import annotations

import hashlib

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.common import documents, land

# A witness is a sequence of steps: a node's sibling follows one of the first two; the third has none.
LEFT, RIGHT, ALONE = b"<", b">", b"-"
DIGEST_BYTES = 32
# monotonically_increasing_id keeps the partition above this bit.
PARTITION_BIT = 33


def joined(*nodes: bytes) -> bytes:
    """The parent of one or two nodes: the hash of their digests in hexadecimal, one after the other."""
    return hashlib.sha256("".join(n.hex() for n in nodes).encode()).digest()


class OpenSubtrees:
    """A tree that grows by appending leaves, with the witness of every leaf so far."""

    def __init__(self) -> None:
        self.witnesses: list[bytearray] = []
        self._open: list[tuple[int, bytes, list[bytearray]]] = []  # level, node, witnesses of the leaves below

    def append(self, leaf: bytes) -> None:
        witness = bytearray()
        self.witnesses.append(witness)
        self._open.append((0, leaf, [witness]))
        self._join_equals()

    def _join_equals(self) -> None:
        while len(self._open) > 1 and self._open[-1][0] == self._open[-2][0]:
            level, right, after = self._open.pop()
            _, left, before = self._open.pop()
            for witness in before:
                witness += RIGHT + right
            for witness in after:
                witness += LEFT + left
            self._open.append((level + 1, joined(left, right), before + after))

    def close(self, levels: int) -> bytes:
        """Complete the tree up to the given level and return its root; nodes without a sibling are hashed alone."""
        while self._open[-1][0] < levels:
            level, node, below = self._open.pop()
            for witness in below:
                witness += ALONE
            self._open.append((level + 1, joined(node), below))
            self._join_equals()
        return self._open[0][1]


def fold(node: bytes, witness: bytes) -> bytes:
    """The root that a leaf and its witness lead to."""
    place = 0
    while place < len(witness):
        step = witness[place : place + 1]
        sibling = witness[place + 1 : place + 1 + DIGEST_BYTES]
        node = joined(node) if step == ALONE else joined(sibling, node) if step == LEFT else joined(node, sibling)
        place += 1 if step == ALONE else 1 + DIGEST_BYTES
    return node


def siblings(witness: bytes) -> list[bytes]:
    """The nodes in a witness, from the leaf to the root."""
    out, place = [], 0
    while place < len(witness):
        if witness[place : place + 1] != ALONE:
            out.append(witness[place + 1 : place + 1 + DIGEST_BYTES])
            place += DIGEST_BYTES
        place += 1
    return out


def number_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its ``tree``, from 0, and the tree's ``size``.

    A tree may hold most of the rows: they are sorted in ranges, and only the ranges are counted by tree.
    """
    sorted_rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    sorted_rows = land(sorted_rows.withColumn("row", F.monotonically_increasing_id()), "ordered_leaves")
    sorted_rows = sorted_rows.withColumn("part", F.shiftright("row", PARTITION_BIT))
    runs = sorted_rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("length"))
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("length").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("length").over(whole).alias("size"))
    placed = sorted_rows.join(runs, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift"))
    return placed.drop("row", "part", "shift")


def blocks(nodes: int, levels: int) -> int:
    """How many blocks of ``levels`` levels hold so many nodes."""
    return -(-nodes // (1 << levels))


def in_blocks(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.withColumn("block", F.shiftright("place", levels)).groupBy("tree", "block")


def grow(nodes: pa.Table, levels: int) -> tuple[pa.Table, OpenSubtrees, bytes]:
    """Append a block's nodes in their order; returns them in it, the subtrees and the block's root."""
    nodes = nodes.sort_by("place")
    subtrees = OpenSubtrees()
    for node in nodes["node"].to_pylist():
        subtrees.append(node)
    size = nodes["size"][0].as_py()
    return nodes, subtrees, subtrees.close(min(levels, (size - 1).bit_length()))


def block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """The roots of all blocks, placed as the nodes of smaller trees."""

    def root(block: pa.Table) -> pa.Table:
        first = block.slice(0, 1)
        columns = [first["tree"], first["block"], pa.array([blocks(first["size"][0].as_py(), levels)]), pa.array([grow(block, levels)[2]])]
        return pa.table(columns, names=["tree", "place", "size", "node"])

    return in_blocks(nodes.select("tree", "place", "size", "node"), levels).applyInArrow(root, "tree string, place long, size long, node binary")


def grow_trees(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The leaves, the roots of their blocks, the roots of blocks of those, and so on up to one root a tree."""
    tiers, most = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while len(tiers) == 1 or most > 1:
        tiers.append(land(block_roots(tiers[-1], levels), "block_roots"))
        most = blocks(most, levels)
    return tiers


def attach_witnesses(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Add the ``witness`` and ``roots`` of all nodes, given those of their blocks' roots."""

    def extend(block: pa.Table, root: pa.Table) -> pa.Table:
        block, subtrees, _ = grow(block, levels)
        rest = root["witness"][0].as_py()
        witnesses = pa.array([bytes(w) + rest for w in subtrees.witnesses], pa.binary())
        roots = pa.array([root["roots"][0].as_py()] * len(block), pa.list_(pa.binary()))
        return block.drop_columns("block").append_column("witness", witnesses).append_column("roots", roots)

    proof = [T.StructField("witness", T.BinaryType()), T.StructField("roots", T.ArrayType(T.BinaryType()))]
    block_roots = above.select("tree", F.col("place").alias("block"), "witness", "roots").groupBy("tree", "block")
    return in_blocks(nodes, levels).cogroup(block_roots).applyInArrow(extend, T.StructType([*nodes.schema, *proof]))


def prove(tiers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The leaves with witnesses, given ``tree``, ``place``, ``witness`` and ``roots`` of each tree's root."""
    for nodes in tiers[-2:0:-1]:
        above = land(attach_witnesses(nodes, above, levels), "witnesses")
    return attach_witnesses(tiers[0], above, levels)


def merkle_manifest(
    rows: DataFrame, group: Column, order: Column, leaf: Column, carry: Column, block_levels: int = 10
) -> DataFrame:
    """A witness for every row, with the hashes it ties together.

    ``leaf`` is a row's digest (binary), ``group`` its group's name and ``order`` its place in the group;
    rows equal in both are ordered by leaf. In each group, and then among the groups' subroots by name
    in byte order, every two consecutive nodes become one, and a last node without a partner is hashed
    alone, until one remains. Null groups and null orders come first. The result has ``carry``, ``leaf``,
    ``subroot``, ``root`` and ``witness``. An empty table has no root and gives no row.
    A task grows up to ``block_levels`` levels at once.
    """
    # No null, and in the same order as the names.
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))
    leaves = land(rows.select(tree.alias("tree"), order.alias("order"), leaf.alias("node"), carry.alias("carry")), "leaves")
    tiers = grow_trees(land(number_rows(leaves, ["order", "node"]).drop("order"), "leaves"), block_levels)

    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    upper = grow_trees(land(number_rows(subroots, ["name"]), "subroots"), block_levels)
    root = upper[-1].select("tree", "place", F.lit(b"").alias("witness"), F.array("node").alias("roots"))
    proven = prove(upper, root, block_levels)
    above = proven.select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "witness", F.concat(F.array("node"), "roots").alias("roots")
    )
    result = prove(tiers, land(above, "subroots"), block_levels)
    return result.select("carry", F.col("node").alias("leaf"), F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "witness")


def row_digest(*fields: Column) -> Column:
    """SHA-256 over the fields, each as ``-`` if null, else its length in bytes, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def check_witness(leaf: Column, witness: Column) -> Column:
    """A struct of the hash of the witness's nodes, and the root that the leaf leads to with it, in hexadecimal."""

    @F.pandas_udf("proof string, folded string")
    def check(leaves: pd.Series, witnesses: pd.Series) -> pd.DataFrame:
        rows = [(joined(*siblings(w)).hex(), fold(n, w).hex()) for n, w in zip(leaves, witnesses, strict=True)]
        return pd.DataFrame(rows, columns=["proof", "folded"])

    return check(leaf, witness)


def verify_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """A manifest of all documents by language, checked after tampering with the length of every seventh or so."""
    docs = documents(spark, table_dir)
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0

    def digest(n_chars: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    tampered = F.when(chosen & F.col("n_chars").isNotNull(), digest(F.col("n_chars") + 1))
    carry = F.struct("doc_id", tampered.alias("tampered"))
    found = merkle_manifest(docs, F.col("lang"), F.col("doc_id"), digest(F.col("n_chars")), carry)
    found = found.withColumn("check", check_witness(F.coalesce("carry.tampered", "leaf"), F.col("witness")))
    hexed = [F.lower(F.hex(c)).alias(c) for c in ("leaf", "subroot", "root")]
    out = found.select("carry.doc_id", *hexed, F.col("check.proof").alias("proof_sha256"), F.col("check.folded").alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
