"""Near-duplicate documents by one-permutation MinHash.

1. Every text becomes a set of hashed word shingles.  One permutation of the
   hashes fills the bins of a sketch; an empty bin borrows from a bin picked by
   a hash of its own number (optimal densification), so short texts get full
   sketches too.
2. Texts with equal sets form one class, and only one member goes on.
3. The sketch is cut into bands.  Classes that agree in a band are tied to the
   smallest member of that bucket, so a bucket of n gives n - 1 edges, never
   n * n.
4. Classes held together by such edges form a cluster.  Any two classes that
   share a bucket are in one cluster, and each cluster is compared on the full
   sets, in blocks of bounded size.  Links between members that are already
   connected are not looked for again.
5. The links found join classes into groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.llm.text import documents, map_texts, shingle_hashes, word_hashes
from beatline.operators.graph import connected_components
from beatline.operators.storage import cut_lineage

BINS = 256
# Chance that two texts at the threshold share no band.
MISS = 1e-6
# Shingles compared in one task, and what a member costs besides its own.
BLOCK_SHINGLES = 4_000_000
MEMBER_COST = 1_000
# A sketch of 256 bins strays from the true similarity by over 0.2 less than once in 10**9.
SKETCH_MARGIN = 0.2

_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - 8)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of `words` words.

    A-Z count as a-z; words end at ASCII white space.  A shorter text is one
    shingle, a text without words has none.
    """
    return np.unique(shingle_hashes(word_hashes((text or "").encode().lower()), words))


@lru_cache(maxsize=1)
def _donors() -> np.ndarray:
    """For each bin, the order in which it asks the others for a value."""
    return np.stack([np.random.default_rng(i).permutation(BINS) for i in range(BINS)])


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The least hash in each bin of a sorted, non-empty set; empty bins are densified."""
    at = np.searchsorted(shingles, _EDGES)
    filled = np.append(at[1:], len(shingles)) > at
    values = shingles[np.minimum(at, len(shingles) - 1)]
    empty = np.flatnonzero(~filled)
    if len(empty):
        donors = _donors()[empty]
        values[empty] = values[donors[np.arange(len(empty)), filled[donors].argmax(axis=1)]]
    return values


def band_rows(similarity: float) -> int:
    """The most bins per band that still miss a pair at the threshold less often than MISS."""
    fits = [r for r in range(1, 17) if (1 - similarity**r) ** (BINS // r) <= MISS]
    return max(fits, default=1)


def band_hashes(values: np.ndarray, rows: int) -> np.ndarray:
    bands = values[: BINS // rows * rows].reshape(-1, rows)
    out = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        out = (out ^ column) * np.uint64(0x9FB21C651E98DF25)
        out ^= out >> np.uint64(31)
    return out.view(np.int64)


def sketches(docs: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """id, n_shingles, digest of the set and its band hashes (both null for an empty set)."""
    rows = band_rows(percent / 100)

    def work(texts: list[str | None]) -> list[pa.Array]:
        sets = [shingle_set(t, words) for t in texts]
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        bands = [band_hashes(sketch(s), rows) if len(s) else None for s in sets]
        return [
            pa.array([len(s) for s in sets], type=pa.int64()),
            pa.array(digests, type=pa.binary()),
            pa.array(bands, type=pa.list_(pa.int64())),
        ]

    fields = [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("digest", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ]
    return map_texts(docs, [id_col], text_col, fields, work)


def star_edges(classes: DataFrame) -> DataFrame:
    """Edges (src, dst) from every member of a band bucket to its smallest one."""
    banded = classes.select("node", F.explode("bands").alias("band"))
    centres = banded.groupBy("band").agg(F.min("node").alias("centre"), F.count(F.lit(1)).alias("n"))
    tied = banded.join(centres.filter("n > 1"), "band").filter("node > centre")
    return tied.select(F.col("node").alias("src"), F.col("centre").alias("dst")).distinct()


def _find(parent: np.ndarray, x: int) -> int:
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def links_within(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that join everything joinable among `sets`.

    With members of two sides, only pairs across them are compared.  A pair
    already connected is passed over, so fewer links than members come out.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    values = np.stack([sketch(sets[i]).astype(np.uint32) for i in order])
    side, both = sides[order], len(set(sides.tolist())) > 1
    parent = np.arange(len(sets))
    group = parent.copy()
    for i in range(len(sets) - 1):
        # Sizes ascend: beyond `last` a set is too large to be similar enough.
        last = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
        rest = slice(i + 1, last)
        near = (values[rest] == values[i]).mean(axis=1) >= percent / 100 - SKETCH_MARGIN
        near &= group[rest] != group[i]
        if both:
            near &= side[rest] != side[i]
        for j in np.flatnonzero(near) + i + 1:
            a, b = _find(parent, i), _find(parent, j)
            if a == b:
                continue
            common = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                parent[max(a, b)] = min(a, b)
                group[group == group[j]] = group[i]
                yield int(order[i]), int(order[j])


def cluster_parts(members: DataFrame) -> DataFrame:
    """Add to cluster members (node, cluster, n_shingles) how their cluster is compared.

    Small clusters share one of `shared` blocks.  A cluster too large for one is cut
    into `parts`, and `own` is the part that the member belongs to.
    """
    cost = F.sum(F.col("n_shingles") + MEMBER_COST)
    sizes = cut_lineage(members.groupBy("cluster").agg(F.ceil(cost / BLOCK_SHINGLES).alias("parts"), cost.alias("cost")))
    small = sizes.filter("parts = 1").agg(F.sum("cost")).first()[0] or 0
    dealt = members.join(sizes.drop("cost"), "cluster").withColumn("shared", F.lit(small // BLOCK_SHINGLES + 1))
    return dealt.select("node", "cluster", "parts", "shared", F.pmod(F.xxhash64("node"), "parts").alias("own"))


def compared_blocks(sets: DataFrame) -> DataFrame:
    """Copy the sets of members to the blocks where they are compared.

    Each pair of parts of a large cluster has a block of its own.  Output: node,
    cluster, block, side (the member's part) and shingles.
    """
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    dealt = sets.select("*", other)
    pair = F.concat_ws(" ", "cluster", F.least("own", "other"), F.greatest("own", "other"))
    together = F.pmod(F.xxhash64("cluster"), "shared").cast("string")
    block = F.when(F.col("parts") > 1, pair).otherwise(together)
    return dealt.select("node", "cluster", block.alias("block"), F.col("own").alias("side"), "shingles")


def group_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents whose shingle sets are at least `percent` % similar.

    Output, one row per input row: id, n_shingles, component_id (the smallest id
    that a chain of links reaches), kept (true for that document itself).  A
    text without words links with nothing.  Rows that repeat an id count as one
    document; a row without an id can join a group but never lead one.
    """
    sketched = cut_lineage(sketches(docs, words, percent, id_col, text_col))
    classes = sketched.filter("digest is not null").groupBy("digest").agg(F.min(id_col).alias("node"))
    nodes = sketched.join(classes.select("node"), F.col(id_col) == F.col("node"), "left_semi").select(
        F.col(id_col).alias("node"), "n_shingles", "bands"
    )
    edges = cut_lineage(star_edges(nodes))
    ends = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    clusters = connected_components(ends, edges).withColumnRenamed("component", "cluster")
    members = cluster_parts(nodes.select("node", "n_shingles").distinct().join(clusters, "node"))

    def work(texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([shingle_set(t, words).tobytes() for t in texts], type=pa.binary())]

    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("_body")).join(members, "node")
    sets = map_texts(texts, members.columns, "_body", [T.StructField("shingles", T.BinaryType())], work)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, cluster in block.groupby("cluster"):
            ids = cluster["node"].to_numpy()
            members = [np.frombuffer(s, dtype=np.uint64) for s in cluster["shingles"]]
            found += [(ids[a], ids[b]) for a, b in links_within(members, cluster["side"].to_numpy(), percent)]
        return pd.DataFrame(found, columns=["src", "dst"])

    kind = docs.schema[id_col].dataType.simpleString()
    links = cut_lineage(compared_blocks(sets).groupBy("block").applyInPandas(compare, f"src {kind}, dst {kind}"))
    linked = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    groups = classes.join(connected_components(linked, links), "node", "left")
    component = F.coalesce("component", "node", id_col)
    return sketched.join(groups, "digest", "left").select(
        id_col, "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col(id_col)).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return group_near_duplicates(documents(spark, sf_dir), words=3, percent=85)
