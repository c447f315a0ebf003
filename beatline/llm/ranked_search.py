"""Rank all documents of a corpus for each of a set of items, by integer BM25.

Only the items' own words matter for a score, so a document is reduced to its bag:
how often it holds each word of the items, plus `m`, which stands for its length.
Documents with equal bags have equal scores.  They form one class, each class is
scored once, and a class takes its places in the ranking by ascending document id.

1. One pass over the texts gives every document's length and bag.
2. Counts over all documents give the weight of each word and every `m`.
3. Equal bags become one class that remembers its smallest document ids.
4. Every task scores its classes against all items and keeps the best few for each
   item, so what is exchanged does not grow with the corpus.

Items are taken in blocks of bounded size, each with a pass of its own.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.llm.text import documents, map_texts, ragged
from beatline.operators.storage import cut_lineage

# Item words held at once by the driver and by each task.
BLOCK_WORDS = 2_000_000
# Matches of a class's words with items that are added up at once.
SLICE_MATCHES = 2_000_000
# Bytes of one text split at once.
PIECE_BYTES = 1 << 22

# ASCII letters and digits stay, A-Z as a-z; other ASCII bytes part words, and all
# bytes of other characters belong to them.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")


def word_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, a piece of it at a time."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        yield text[at:end].translate(_WORD_BYTES).split()
        at = end


def item_words(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """item (the id) and words (distinct), one row per id."""

    def work(texts: list[bytes | None]) -> list[pa.Array]:
        found = [sorted({w for piece in word_pieces(t or b"") for w in piece}) for t in texts]
        return [pa.array(found, type=pa.list_(pa.binary()))]

    rows = items.select(F.col(id_col).alias("item"), F.col(text_col).cast("binary").alias("body"))
    words = map_texts(rows, ["item"], "body", [T.StructField("words", T.ArrayType(T.BinaryType()))], work)
    return words.groupBy("item").agg(F.array_distinct(F.flatten(F.collect_list("words"))).alias("words"))


def bags(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc, n (words of the text), terms (ascending numbers of the known ones) and counts.

    docs: doc and body, the text as bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def work(texts: list[bytes | None]) -> list[pa.Array]:
        known = shared.value
        sizes, terms, counts = [], [], []
        for text in texts:
            seen: Counter[bytes] = Counter()
            for piece in word_pieces(text or b""):
                seen.update(piece)
            sizes.append(seen.total())
            bag = sorted((known[w], c) for w, c in seen.items() if w in known)
            pairs = np.array(bag, dtype=np.int32).reshape(-1, 2)
            terms.append(pairs[:, 0])
            counts.append(pairs[:, 1])
        return [pa.array(sizes, type=pa.int64()), ragged(terms, pa.int32()), ragged(counts, pa.int32())]

    ints = T.ArrayType(T.IntegerType())
    fields = [T.StructField("n", T.LongType()), T.StructField("terms", ints), T.StructField("counts", ints)]
    return map_texts(docs, ["doc"], "body", fields, work)


def equal_bags(found: DataFrame, k: int) -> DataFrame:
    """One row per class of documents with the same terms, counts and m: these and its k smallest ids.

    The hash brings a class together and the bags themselves are compared.  Every
    task passes on only the k smallest ids of a class, however many copies it has.
    """
    same = ["hash", "m", "terms", "counts"]
    hashed = found.withColumn("hash", F.xxhash64("m", "terms", "counts"))
    first = F.row_number().over(Window.partitionBy(*same).orderBy("doc"))
    kept = hashed.withColumn("place", first).filter(F.col("place") <= k)
    return kept.groupBy(*same).agg(F.array_sort(F.collect_list("doc")).alias("members"))


def word_weights(n_docs: int, holding: np.ndarray) -> np.ndarray:
    """floor(1000 ln((2N + 2) / (2 df + 1))) for words that `holding` documents hold."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], dtype=np.int64)


def _slices(cost: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that cost about `most` together, and one row at least."""
    starts = np.flatnonzero(np.diff(np.cumsum(cost) // most, prepend=-1))
    yield from zip(starts.tolist(), [*starts[1:].tolist(), len(cost)])


class _Best:
    """For each item, the k best classes so far: minus the score, the smallest id, all ids."""

    def __init__(self, n_items: int, k: int):
        self.k, self.found = k, [[] for _ in range(n_items)]
        self.least = np.ones(n_items)

    def add(self, scores: np.ndarray, members: list[list]) -> None:
        """scores: one row per class, one column per item."""
        reached = scores >= self.least
        for item in np.flatnonzero(reached.any(axis=0)):
            column, new = scores[:, item], np.flatnonzero(reached[:, item])
            if len(new) > self.k:
                # Ids decide between equal scores, so all that reach the k-th highest stay.
                new = new[column[new] >= np.partition(column[new], -self.k)[-self.k]]
            rows = self.found[item] + [(-int(column[i]), members[i][0], members[i]) for i in new]
            self.found[item] = best = sorted(rows, key=lambda r: r[:2])[: self.k]
            if len(best) == self.k:
                self.least[item] = -best[-1][0]


def best_classes(classes: DataFrame, weights: np.ndarray, holders: list[list[int]], n_items: int, k: int) -> DataFrame:
    """number (of an item), score and members of each task's k best classes per item.

    weights: per word; holders: per word, the numbers of the items that hold it.
    Scores are whole numbers below 2**53, which doubles add exactly.
    """
    sizes = np.array([len(h) for h in holders], dtype=np.int64)
    flat = np.array([i for h in holders for i in h], dtype=np.int64)
    shared = classes.sparkSession.sparkContext.broadcast((weights, sizes, np.cumsum(sizes) - sizes, flat))

    def scores_of(row: np.ndarray, terms: np.ndarray, gain: np.ndarray, n_rows: int) -> np.ndarray:
        _, size, start, items = shared.value
        each = size[terms]
        place = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        cell = np.repeat(row, each) * n_items + items[np.repeat(start[terms], each) + place]
        return np.bincount(cell, np.repeat(gain, each), n_rows * n_items).reshape(n_rows, n_items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, size = shared.value[:2]
        best, ids = _Best(n_items, k), None
        for batch in batches:
            m, ids = batch.column(0).to_numpy(), batch.schema.field(3).type
            terms, members = batch.column(1).flatten().to_numpy(), batch.column(3).to_pylist()
            counts = batch.column(2).flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(m)), np.diff(batch.column(1).offsets.to_numpy()))
            gain = weight[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * m[row]))
            matches = np.bincount(row, size[terms], len(m)).astype(np.int64)
            for lo, hi in _slices(matches + n_items, SLICE_MATCHES):
                a, b = np.searchsorted(row, [lo, hi])
                best.add(scores_of(row[a:b] - lo, terms[a:b], gain[a:b], hi - lo), members[lo:hi])
        rows = [(i, -r[0], r[2]) for i, found in enumerate(best.found) for r in found]
        if rows:
            columns = zip(zip(*rows), (pa.int32(), pa.int64(), ids))
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in columns], ["number", "score", "members"])

    members = classes.schema["members"].dataType.simpleString()
    return classes.select("m", "terms", "counts", "members").mapInArrow(run, f"number int, score bigint, members {members}")


def _rank_block(docs: DataFrame, items: list, id_type: str, k: int) -> DataFrame:
    """The ranking for rows (item, words) held by the driver."""
    words = sorted({w for r in items for w in r.words})
    numbers = {bytes(w): i for i, w in enumerate(words)}
    holders: list[list[int]] = [[] for _ in words]
    for i, r in enumerate(items):
        for w in r.words:
            holders[numbers[bytes(w)]].append(i)
    found = cut_lineage(bags(docs, numbers))
    total = found.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    holding = np.zeros(len(words), dtype=np.int64)
    for r in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[r.term] = r["count"]
    # The product can pass 64 bits in a large corpus, hence the decimals.
    length = F.expr(f"10 + (90 * cast(n as decimal(20, 0)) * {total.docs}) div {max(total.words, 1)}")
    usable = found.filter("doc is not null and size(terms) > 0").select("doc", length.alias("m"), "terms", "counts")
    best = best_classes(equal_bags(usable, k), word_weights(total.docs, holding), holders, len(items), k)
    names = docs.sparkSession.createDataFrame([(i, r.item) for i, r in enumerate(items)], f"number int, item_id {id_type}")
    ranked = best.select("number", "score", F.explode("members").alias("doc_id"))
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "doc_id"))
    kept = ranked.withColumn("rank", place).filter(F.col("rank") <= k)
    return kept.join(names, "number").select("item_id", "rank", "doc_id", "score")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    doc_id: str = "doc_id",
    doc_text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The k highest-scoring documents of each item: item_id, rank (from 1), doc_id, score.

    Only scores above 0 count; equal ones are ranked by ascending document id.  A
    null text has no words.  Items that share an id are one item with the words of
    all.  A document without an id counts in the corpus's statistics but is never
    returned, and rows that repeat an id are documents of their own.  Texts of any
    length are read whole, in pieces.  Without documents or items nothing comes out.
    """
    bodies = docs.select(F.col(doc_id).alias("doc"), F.col(doc_text).cast("binary").alias("body"))
    words = cut_lineage(item_words(items, item_id, item_text))
    blocks = (words.agg(F.sum(F.size("words"))).first()[0] or 0) // BLOCK_WORDS + 1
    id_type = items.schema[item_id].dataType.simpleString()
    own = F.pmod(F.xxhash64("item"), F.lit(blocks))
    parts = (_rank_block(bodies, words.filter(own == b).collect(), id_type, k) for b in range(blocks))
    return reduce(DataFrame.union, [cut_lineage(p) for p in parts])


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
