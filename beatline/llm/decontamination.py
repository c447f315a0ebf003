"""Benchmark leaks in a corpus, found by pieces and confirmed by edit distance.

An item of n words may differ from its copy in a text by up to k word edits.
Cut into k + 1 pieces, at least one piece of it then stands in the text
unchanged.  Any cut will do, so items are cut where their pieces are rarest: words
that thousands of items share lead to none of them.  Exact hits of the pieces are
looked up in a hash table;
around each hit Myers' bit-parallel algorithm, with words as its letters,
computes the distance of the whole item.  In scripts written without spaces,
every character counts as a word.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.llm.text import documents, map_texts, plain_words
from beatline.operators.storage import cut_lineage

# Words of a piece that are looked up; a shorter piece is looked up whole.
PIECE_WORDS = 4
PIECES_PER_SECTION = 64
# Share of an item's words that may be edited.
MAX_ERRORS = 0.2
# Items searched for in one pass over the corpus.
ITEMS_PER_PASS = 50_000
_TABLE_BITS = 20


# Thai to Burmese, Khmer, smaller scripts of the region, kana, bopomofo, Han.
_SPACELESS = re.compile(
    "[\u0e00-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u3005-\u3007\u3040-\u312f\u31a0-\u31bf\u31f0-\u31ff"
    "\u3400-\u4dbf\u4e00-\u9fff\ua9e0-\ua9ff\uaa60-\uaadf\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]+"
)
# Signs and spaces outside ASCII.
_SIGNS = re.compile(f"[{''.join(c for c in map(chr, range(128, 1 << 16)) if unicodedata.category(c)[0] in 'PSZ')}]+")


def split_words(text: str) -> np.ndarray:
    """Word hashes that ignore case and punctuation, one for each character of a script without spaces."""
    if not text.isascii():
        text = _SPACELESS.sub(lambda run: f" {' '.join(run[0])} ", _SIGNS.sub(" ", text))
    return plain_words(text)


def error_budget(words: int, max_errors: float = MAX_ERRORS) -> int:
    """Word edits allowed for an item; at least one word must stay."""
    return max(0, min(int(words * max_errors + 1e-9), words - 1))


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` words."""
    n = len(words) - size + 1
    out = words[: max(n, 0)].copy()
    for k in range(1, size if n > 0 else 1):
        out *= np.uint64(0x9FB21C651E98DF25)
        out += words[k : n + k]
    return out


def rarest_starts(counts: np.ndarray, size: int, pieces: int) -> np.ndarray:
    """Where to take `pieces` runs of `size` words that don't overlap and have the least total count.

    counts: how often the run that begins at each word occurs.  Runs are chosen in
    sections of up to PIECES_PER_SECTION pieces, which keeps long items cheap.
    """
    words, starts = len(counts) + size - 1, []
    for first in range(0, pieces, PIECES_PER_SECTION):
        n = min(PIECES_PER_SECTION, pieces - first)
        at, end = words * first // pieces, words * (first + n) // pieces
        slack = end - at - n * size
        # Run j starts at at + j * size + shift, and shifts never fall from one run to the next.
        costs = np.stack([counts[at + j * size : at + j * size + slack + 1] for j in range(n)])
        for j in range(1, n):
            costs[j] += np.minimum.accumulate(costs[j - 1])
        shift, found = slack, []
        for j in reversed(range(n)):
            shift = int(np.argmin(costs[j, : shift + 1]))
            found.append(at + j * size + shift)
        starts += reversed(found)
    return np.array(starts)


class Items:
    """Benchmark items prepared for the search: pieces and a table of their hashes, by length looked up."""

    def __init__(self, items: list[tuple[int, str]], max_errors: float = MAX_ERRORS):
        self.ids = [i for i, _ in items]
        self.words = [split_words(t) for _, t in items]
        self.budgets = [error_budget(len(w), max_errors) for w in self.words]
        self.pieces: dict[int, dict[int, list[tuple[int, int]]]] = {}
        self.tables: dict[int, np.ndarray] = {}
        sizes = [min(len(w) // (b + 1), PIECE_WORDS) for w, b in zip(self.words, self.budgets)]
        for size in sorted(set(sizes) - {0}):
            here = [k for k, s in enumerate(sizes) if s == size]
            runs = [_runs(self.words[k], size) for k in here]
            _, place, counts = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
            each = np.split(counts[place], np.cumsum([len(r) for r in runs])[:-1])
            self.pieces[size], self.tables[size] = defaultdict(list), np.zeros(1 << _TABLE_BITS, dtype=bool)
            for k, run, count in zip(here, runs, each):
                starts = rarest_starts(count, size, self.budgets[k] + 1)
                for at in starts.tolist():
                    self.pieces[size][int(run[at])].append((k, at))
                self.tables[size][run[starts] >> np.uint64(64 - _TABLE_BITS)] = True

    def hits(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item number, where it would start) for every piece that stands in a text."""
        for size, table in self.tables.items():
            runs = _runs(words, size)
            for at in np.flatnonzero(table[runs >> np.uint64(64 - _TABLE_BITS)]).tolist():
                for k, offset in self.pieces[size].get(int(runs[at]), ()):
                    yield k, at - offset


def edit_distance(item: list[int], window: list[int]) -> int:
    """Least word edits between `item` and any stretch of `window` (Myers 1999).

    Each bit of `up` and `down` says whether the distance rises or falls by one
    along the item at the current word of the window.
    """
    places: dict[int, int] = defaultdict(int)
    for k, word in enumerate(item):
        places[word] |= 1 << k
    every, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = every, 0, len(item)
    best = distance
    for word in window:
        same = places.get(word, 0)
        flat = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | ~(flat | up) & every, up & flat
        if right_up & top:
            distance += 1
        elif right_down & top:
            distance -= 1
        best = min(best, distance)
        # A stretch may begin anywhere, so no one is carried in at the start.
        right_up, right_down = right_up << 1 & every, right_down << 1 & every
        up, down = right_down | ~(flat | right_up) & every, right_up & flat
    return best


def find_items(text: str | None, items: Items) -> list[tuple[int, int, int]]:
    """(item number, word edits, word position) of the closest copy of each item in a text."""
    words = split_words(text) if text else np.zeros(0, dtype=np.uint64)
    best: dict[int, tuple[int, int]] = {}
    tried = set()
    for k, start in items.hits(words):
        if (k, start) in tried or best.get(k, (1,))[0] == 0:
            continue
        tried.add((k, start))
        item, budget = items.words[k], items.budgets[k]
        if start >= 0 and np.array_equal(words[start : start + len(item)], item):
            best[k] = (0, start)
            continue
        if budget:
            window = words[max(0, start - budget) : start + len(item) + budget]
            distance = edit_distance(item.tolist(), window.tolist())
            if distance <= budget and distance < best.get(k, (budget + 1,))[0]:
                best[k] = (distance, max(0, start))
    return [(k, *found) for k, found in sorted(best.items())]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_errors: float = MAX_ERRORS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item, with up to `max_errors` of its words edited.

    benchmark: item_id, text.  Output, one row per document and item found: id,
    item_id, n_edits, word_at.  Case and punctuation don't count.  Items too
    short for an edit are found as exact copies; null texts and those without
    words hold and leak nothing.  A benchmark of any size is searched for in
    passes of bounded size; an item listed twice is reported once per listing.
    """
    usable = benchmark.filter("text is not null").select("item_id", "text")
    passes = usable.count() // ITEMS_PER_PASS + 1
    numbered = usable.withColumn("_pass", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))
    kind = T.StructType(
        [T.StructField("item_id", T.LongType()), T.StructField("n_edits", T.IntegerType()), T.StructField("word_at", T.IntegerType())]
    )

    def one_pass(number: int) -> DataFrame:
        items = Items([(r.item_id, r.text) for r in numbered.filter(F.col("_pass") == number).collect()], max_errors)

        def work(texts: list[str | None]) -> list[pa.Array]:
            rows = [
                [{"item_id": items.ids[k], "n_edits": edits, "word_at": at} for k, edits, at in find_items(t, items)]
                for t in texts
            ]
            arrow = pa.struct([("item_id", pa.int64()), ("n_edits", pa.int32()), ("word_at", pa.int32())])
            return [pa.array(rows, type=pa.list_(arrow))]

        return map_texts(docs, [id_col], text_col, [T.StructField("_found", T.ArrayType(kind))], work)

    # With several passes each is finished before the items of the next are fetched.
    found = one_pass(0) if passes == 1 else reduce(DataFrame.unionAll, [cut_lineage(one_pass(n)) for n in range(passes)])
    return found.select(id_col, F.explode("_found").alias("_leak")).select(id_col, "_leak.*")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, and which one."""
    return find_leaks(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
