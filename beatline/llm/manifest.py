"""A Merkle manifest: one digest for a whole table of documents, and a proof for each row.

Every row is a leaf.  The leaves of one group (here a language), in order of their
ids, form a tree; the roots of all groups, in order of their names, form the tree
above.  In every level two consecutive nodes become the hash of both, and a last
single one the hash of itself, until one node remains.

Trees are worked on in superblocks of 4096 neighbouring nodes.  On the way up each
superblock is reduced to its top node, and these tops are the nodes of the next
round.  On the way down each superblock meets the outer nodes that its proofs need
in one cogrouped task, which rebuilds its part of the tree, completes the proof of
every leaf and folds it to a root.  No task holds more than one superblock.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.llm.text import documents
from beatline.operators.storage import cut_lineage

# Levels of the tree that one superblock spans, and its number of nodes.
LEVELS = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(values: list[Column]) -> Column:
    """Hash of the values, each led by its length in bytes; a null is one dash."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add `pos`, a row's place in its `tree` by `order`, and `size`, the rows of that tree.

    Rows are range-partitioned, so that a tree of any size spreads over tasks; only
    the counts per tree and partition are summed up across them.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = cut_lineage(ranged.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}))
    parts = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    return placed.join(starts, ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def subtree(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """The levels above consecutive nodes of a tree with `size` nodes, for at most `height` levels."""
    levels = [nodes]
    for _ in range(min(height, (size - 1).bit_length())):
        last = levels[-1]
        levels.append([digest(*last[i : i + 2]) for i in range(0, len(last), 2)])
    return levels


def proofs(nodes: list[str], size: int, height: int, outer: str) -> list[str]:
    """For each node the steps to the root; `outer` has those from the superblock's top on.

    A step is `<` or `>` and the sibling on that side, or `-` where there is none.
    """
    found = [outer]
    for level in subtree(nodes, size, height)[-2::-1]:
        steps = [f"<{level[i - 1]}" if i % 2 else f">{level[i + 1]}" if i + 1 < len(level) else "-" for i in range(len(level))]
        found = [f"{step} {found[i // 2]}".rstrip() for i, step in enumerate(steps)]
    return found


def fold(leaf: str, proof: str) -> str:
    """The root that a leaf and its proof lead to."""
    for step in proof.split():
        leaf = digest(step[1:], leaf) if step[0] == "<" else digest(leaf, step[1:])
    return leaf


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("pos", height))


def reduce_blocks(nodes: DataFrame, height: int) -> DataFrame:
    """The top node of every superblock, numbered within its tree like the nodes were."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        first, size = block.iloc[0], int(block["size"].iloc[0])
        root = subtree(block.sort_values("pos")["node"].tolist(), size, height)[-1][0]
        return pd.DataFrame([[first["tree"], first["block"], ((size - 1) >> height) + 1, root]])

    grouped = _blocks(nodes, height).select("tree", "block", "pos", "size", "node").groupBy("tree", "block")
    return cut_lineage(grouped.applyInPandas(top, "tree string, pos long, size long, node string"))


def grow(nodes: DataFrame, height: int) -> list[DataFrame]:
    """`nodes`, the tops of their superblocks, the tops of those, until each tree has one node."""
    rounds, most = [nodes], nodes.agg(F.max("size")).first()[0] or 1
    while most > 1:
        rounds.append(reduce_blocks(rounds[-1], height))
        most = ((most - 1) >> height) + 1
    return rounds


def extend_proofs(nodes: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """tree, pos, proof, subroot and root of every node, from those of the superblocks' tops."""

    def join(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("pos"), above.iloc[0]
        steps = proofs(block["node"].tolist(), int(block["size"].iloc[0]), height, above["proof"])
        return block[["tree", "pos"]].assign(proof=steps, subroot=above["subroot"], root=above["root"])

    return (
        _blocks(nodes, height)
        .select("tree", "block", "pos", "size", "node")
        .groupBy("tree", "block")
        .cogroup(outer.groupBy("tree", "pos"))
        .applyInPandas(join, "tree string, pos long, proof string, subroot string, root string")
    )


def dataset_manifest(
    docs: DataFrame,
    id_col: str = "doc_id",
    group_col: str = "lang",
    fields: tuple[str, ...] = FIELDS,
    received: dict[str, Column] | None = None,
    height: int = LEVELS,
) -> DataFrame:
    """One row per document: id, leaf, subroot, root, proof, proof_sha256, folded_root, verified.

    leaf hashes the `fields` of the row, subroot stands for its group, root for the
    table.  `received` replaces fields by their values in a copy to be checked:
    folded_root is what the copy's leaf and the proof lead to, and verified whether
    that is the root.  proof_sha256 hashes the siblings in the proof.

    Groups are ordered bytewise, null first, and so are documents by id.  Rows that
    repeat an id are leaves of their own, ordered by their hash.  Null and empty
    values differ, texts are hashed whole, an empty table gives no rows, and columns
    outside `fields` are not read.  A task holds up to 2 ** `height` leaves.
    """
    taken = received or {}
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-")).alias("tree"),
        F.col(id_col).alias("id"),
        leaf_digest([F.col(f) for f in fields]).alias("node"),
        leaf_digest([taken.get(f, F.col(f)) for f in fields]).alias("copy"),
    )
    rounds = grow(numbered(leaves, ["id", "node"]), height)
    groups = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    above = grow(numbered(groups, ["name"]), height)
    outer = above[-1].select("tree", "pos", F.lit("").alias("proof"), F.col("node").alias("subroot"), F.col("node").alias("root"))
    for nodes in above[-2::-1]:
        outer = extend_proofs(nodes, outer, height)
    named = above[0].select("pos", "name", F.col("node").alias("subroot"))
    outer = named.join(outer.drop("tree", "subroot"), "pos").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("pos"), "proof", "subroot", "root"
    )
    for nodes in rounds[-2:0:-1]:
        outer = extend_proofs(nodes, outer, height)

    def finish(block: pd.DataFrame, tops: pd.DataFrame) -> pd.DataFrame:
        block, top = block.sort_values("pos"), tops.iloc[0]
        # A tree of one leaf has no superblock above it: its outer proof is the whole one.
        steps = proofs(block["node"].tolist(), int(block["size"].iloc[0]), height, top["proof"])
        siblings = [digest(*(s[1:] for s in p.split())) for p in steps]
        out = block[["id"]].assign(leaf=block["node"], subroot=top["subroot"], root=top["root"], proof=steps, proof_sha256=siblings)
        return out.assign(folded_root=[fold(c, p) for c, p in zip(block["copy"], steps)])

    text = ", ".join(f"{c} string" for c in ("id", "leaf", "subroot", "root", "proof", "proof_sha256", "folded_root"))
    done = (
        _blocks(rounds[0], height)
        .select("tree", "block", "pos", "size", F.col("id").cast("string").alias("id"), "node", "copy")
        .groupBy("tree", "block")
        .cogroup(outer.groupBy("tree", "pos"))
        .applyInPandas(finish, text)
    )
    key = F.col("id").cast(docs.schema[id_col].dataType).alias(id_col)
    return done.select(key, *done.columns[1:], (F.col("folded_root") == F.col("root")).alias("verified"))


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy with wrong lengths.

    The copy gives one character too many wherever 7 divides the CRC-32 of the id.
    """
    wrong = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    n_chars = F.when(wrong, F.col("n_chars").cast("decimal(20, 0)") + 1).otherwise(F.col("n_chars"))
    return dataset_manifest(documents(spark, sf_dir), received={"n_chars": n_chars}).drop("proof")
