"""Connected components of an undirected graph held as DataFrames.

The graph is contracted round by round.  Every node that still has edges joins its
best neighbour, or stays if it is better itself; edge ends are replaced by the
nodes they joined, and loops and repeated edges go.  What is left shrinks with
every round, so the first one costs most.  Even rounds prefer small nodes, which
takes in a star around its smallest node at once; odd rounds prefer small hashes,
which shortens long paths by a share of their nodes.  When no edge is left, the
steps of all rounds are put together from the last to the first.

Each round is written to shared storage, so a lost executor costs one round;
the driver only sees whether edges are left.  Rounds run in as few tasks as the
number of edges asks for, since many steps over many near-empty partitions cost
more in files than in work.  Edges that fit into one task are joined there without
any shuffle.  Rounds merge sorted tables: a broadcast would take each of them
through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.operators.storage import rewritten

# Edges that one task of a round handles.
ROWS_PER_TASK = 500_000


def _joined(edges: DataFrame, turn: int) -> DataFrame:
    """For every node with edges the one it joins: node, into."""

    def rank(node: Column) -> Column:
        return F.struct((F.xxhash64(node, F.lit(turn)) if turn % 2 else F.lit(0)).alias("order"), node.alias("into"))

    src, dst = F.col("src"), F.col("dst")
    ends = F.array(F.struct(src.alias("node"), dst.alias("other")), F.struct(dst.alias("node"), src.alias("other")))
    near = edges.select(F.inline(ends)).groupBy("node").agg(F.min(rank(F.col("other"))).alias("best"))
    return near.select("node", F.least("best", rank(F.col("node")))["into"].alias("into"))


def _contracted(edges: DataFrame, joined: DataFrame, tasks: int) -> DataFrame:
    """The edges between joined nodes, each once and without loops."""
    moved = edges.join(joined.toDF("src", "a").hint("merge"), "src").coalesce(tasks)
    moved = moved.join(joined.toDF("dst", "b").hint("merge"), "dst").filter("a != b").coalesce(tasks)
    return moved.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct().coalesce(tasks)


def _put_together(rounds: list[DataFrame], tasks: int) -> DataFrame:
    """Where each node ends after all rounds: node, into.

    Every step is written, so that no plan grows with the number of rounds.
    """
    *earlier, last = rounds
    for joined in reversed(earlier):
        further = last.toDF("into", "end").hint("merge")
        moved = joined.join(further, "into", "left").select("node", F.coalesce("end", "into").alias("into"))
        last = rewritten(moved.coalesce(tasks)).coalesce(tasks)
    return last


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    nodes: column `node`; edges: columns `src`, `dst` (either direction), whose ends
    are all among the nodes.  Output: node, component.  Raises NoCheckpointDir in a
    session without a shared folder.
    """
    ordered = edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    left = rewritten(ordered.filter("src != dst").distinct())
    tasks = left.count() // ROWS_PER_TASK + 1
    rounds: list[DataFrame] = []
    while not left.isEmpty():
        left = left.coalesce(tasks)
        rounds.append(rewritten(_joined(left, len(rounds)).coalesce(tasks)).coalesce(tasks))
        left = rewritten(_contracted(left, rounds[-1], tasks))
    found = nodes.select("node", F.col("node").alias("part")).distinct()
    if rounds:
        found = found.join(_put_together(rounds, tasks), "node", "left")
        found = found.select("node", F.coalesce("into", "part").alias("part"))
    found = rewritten(found)
    least = found.groupBy("part").agg(F.min("node").alias("component"))
    return found.join(least, "part").select("node", "component")
