"""Exact search for the largest inner products by segment statistics.

A vector is described by the mean and the deviation of its segments, at first
few long segments, then more short ones.  Two such descriptions bound how near
two vectors can be, and with it their inner product, from the safe side.
Candidates whose bound falls short of the scores already found are dropped
level by level; only the survivors' exact products are computed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256
# Segments per level, coarse to fine.
LEVELS = (4, 16)
# Rows of a block, about: a task holds one block of queries and one of vectors.
QUERY_BLOCK = 32768
CANDIDATE_BLOCK = 8192
# Queries compared at once; a vector is dropped when it falls short for all of them.
BATCH = 128


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that the product of two
    descriptions is at least the inner product of the vectors."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    root = [np.sqrt(p.shape[1]) for p in parts]
    means = [r * p.mean(axis=1) for r, p in zip(root, parts)]
    return np.stack(means + [r * p.std(axis=1) for r, p in zip(root, parts)], axis=1)


def exact_products(candidates: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Integer inner products, a column for each query; in floating point only where that is exact."""
    if np.abs(candidates).max(initial=0) * np.abs(queries).max(initial=0) * queries.shape[1] < 2**53:
        return (candidates @ queries.T).astype(np.int64)
    limit = 2**63 - 1
    left, right = ([[int(x) for x in row] for row in rows] for rows in (candidates, queries))
    out = [[max(-limit, min(limit, sum(a * b for a, b in zip(row, query)))) for query in right] for row in left]
    return np.array(out, dtype=np.int64).reshape(len(left), len(right))


class Best:
    """The k best candidates of each query of a block so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.levels = [segment_statistics(vectors, s) for s in LEVELS]
        self.scores = [np.zeros(0, dtype=np.int64)] * len(ids)
        self.found = [np.zeros(0, dtype=np.int64)] * len(ids)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        levels = [segment_statistics(vectors, s) for s in LEVELS]
        # Rounding must never push a bound below the true product.
        slack = 1e-9 * np.linalg.norm(vectors, axis=1).max(initial=0)
        for at in range(0, len(self.ids), BATCH):
            batch = range(at, min(at + BATCH, len(self.ids)))
            margin = slack * np.linalg.norm(self.vectors[at : at + BATCH], axis=1) + 1e-6
            bound = levels[0] @ self.levels[0][at : at + BATCH].T + margin
            if any(len(self.scores[q]) < self.k for q in batch):
                most = min(self.k, len(bound) - 1)
                self._compare(batch, ids, vectors, np.unique(np.argpartition(-bound, most, axis=0)[: most + 1]))
            floor = np.array([self._floor(q) for q in batch])
            left = np.flatnonzero((bound >= floor).any(axis=1))
            for mine, theirs in zip(self.levels[1:], levels[1:]):
                left = left[(theirs[left] @ mine[at : at + BATCH].T + margin >= floor).any(axis=1)]
            self._compare(batch, ids, vectors, left)

    def _compare(self, batch: range, ids: np.ndarray, vectors: np.ndarray, rows: np.ndarray) -> None:
        """Keep the best of these rows for every query of the batch."""
        products = exact_products(vectors[rows], self.vectors[batch.start : batch.stop])
        for q, scores in zip(batch, products.T):
            good = np.flatnonzero(scores >= self._floor(q))
            if len(good):
                self._keep(q, ids[rows[good]], scores[good])

    def _floor(self, q: int) -> float:
        return self.scores[q][-1] if len(self.scores[q]) == self.k else -np.inf

    def _keep(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        other = ids != self.ids[q]
        ids, scores = np.append(self.found[q], ids[other]), np.append(self.scores[q], scores[other])
        order = np.lexsort((ids, -scores))
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])[: self.k]]
        self.found[q], self.scores[q] = ids[order], scores[order]

    def rows(self) -> pd.DataFrame:
        sizes = [len(s) for s in self.scores]
        return pd.DataFrame(
            {"query_id": np.repeat(self.ids, sizes), "vec_id": np.concatenate(self.found), "score": np.concatenate(self.scores)}
        )


def _dealt(vectors: DataFrame, mine: str, blocks: int, other: str, copies: int) -> DataFrame:
    """Deal vectors over blocks by their hash, with a copy for each block of the other table."""
    block = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)).cast("int").alias(mine)
    return vectors.select("vec_id", "embedding", block, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))


def _scaled(embeddings: pd.Series) -> list[np.ndarray]:
    return [np.floor(np.asarray(v, dtype=np.float64) * SCALE) for v in embeddings]


def _padded(vectors: list[np.ndarray], width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for k, v in enumerate(vectors):
        out[k, : len(v)] = v
    return out


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k other vectors with the largest inner product with each query.

    Both tables: vec_id, embedding.  Components become floor(256 * x).  Output:
    query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id.
    Vectors that are null or hold a null, NaN or infinity take no part; of two
    lengths, the shorter one is filled up with zeros.  A repeated vec_id counts
    once per query.  Scores beyond 64 bits, which take components above some
    hundred million, count as the largest 64-bit number.  Empty tables give no
    rows; further columns are ignored.

    Every pair of a query block and a vector block is a group of its own, so the
    work spreads over all tasks.  Copies of blocks only ever travel between tasks:
    a join could send all copies of the smaller table through the driver, since
    Spark judges a table by its size before it is copied.  A task returns at most k
    rows per query.
    """

    def usable(df: DataFrame) -> DataFrame:
        x = F.col("embedding")
        bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
        return df.select("vec_id", "embedding").filter(x.isNotNull() & ~F.coalesce(bad, F.lit(True)))

    asked, held = usable(queries), usable(vectors)
    asked_blocks, held_blocks = asked.count() // QUERY_BLOCK + 1, held.count() // CANDIDATE_BLOCK + 1
    # A fixed number of partitions: the blocks are small, but the work on a pair of them is not.
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pair = ["query_block", "vector_block"]
    asked = _dealt(asked, "query_block", asked_blocks, "vector_block", held_blocks).repartition(parts, *pair)
    held = _dealt(held, "vector_block", held_blocks, "query_block", asked_blocks).repartition(parts, *pair)

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        query_vectors, found = _scaled(asked["embedding"]), _scaled(held["embedding"])
        width = max(map(len, [*query_vectors, *found, [0]]))
        best = Best(asked["vec_id"].to_numpy(), _padded(query_vectors, width), k)
        if len(asked) and len(held):
            best.add(held["vec_id"].to_numpy(), _padded(found, width))
        return best.rows()

    found = asked.groupBy(*pair).cogroup(held.groupBy(*pair)).applyInPandas(search, "query_id long, vec_id long, score long")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", order).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return largest_products(vectors, vectors.filter("vec_id % 50 = 0"))
