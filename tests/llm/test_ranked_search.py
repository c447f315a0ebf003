"""Ranked search against scores computed document by document."""

from __future__ import annotations

import math
import random
import re

import pytest

from beatline.llm import ranked_search
from beatline.llm.ranked_search import benchmark_matches, rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, n int", "item_id long, text string, words int"


def words_of(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in WORD.findall(text or "")]


def brute_force(docs, items, k=10):
    found = [(i, words_of(t)) for i, t in docs]
    n_docs, n_words = sum(bool(w) for _, w in found), sum(len(w) for _, w in found)
    out = set()
    for item, text in items:
        terms = set(words_of(text))
        holding = {t: sum(t in w for _, w in found) for t in terms}
        scores = []
        for i, w in found:
            score = 0
            for t in terms & set(w):
                m, tf = 10 + 90 * len(w) * n_docs // n_words, w.count(t)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out |= {(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def ranking(docs, items, spark):
    got = rank_documents(
        spark.createDataFrame([(*d, 1) for d in docs], DOCS), spark.createDataFrame([(*i, 1) for i in items], ITEMS)
    ).collect()
    rows = {(r.item_id, r["rank"], r.doc_id, r.score) for r in got}
    assert len(rows) == len(got)
    return rows


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(spark, monkeypatch, small):
    if small:  # several blocks of items, one class at a time, texts in pieces
        monkeypatch.setattr(ranked_search, "BLOCK_WORDS", 20)
        monkeypatch.setattr(ranked_search, "SLICE_MATCHES", 1)
    draw = random.Random(3)
    vocabulary = ["the", "The", "Été", "été", "a1", "x", "naïve", "語", "of", "Zoo", *[f"w{i}" for i in range(30)]]
    text = lambda n: draw.choice([" ", ", ", "\n", "\x7f"]).join(draw.choices(vocabulary, k=n))
    docs = [(i, text(draw.randint(1, 40))) for i in range(60)]
    docs += [(i, docs[i % 3][1]) for i in range(100, 140)]  # copies, more than a ranking holds
    docs += [(200, None), (201, ""), (202, "--- !!"), (None, "the w1 w2"), (203, "only other words here")]
    items = [(i, text(8)) for i in range(12)] + [(50, docs[0][1]), (51, None), (52, "unheard"), (53, "")]
    assert ranking(docs, items, spark) == brute_force(docs, items)


def test_very_long_text_is_read_whole():
    text = b"Alpha " * 1_500_000 + b"x" * 9_000_000 + b" omega"
    words = [w for piece in ranked_search.word_pieces(text) for w in piece]
    assert len(words) == 1_500_002 and words[0] == b"alpha" and words[-1] == b"omega" and len(words[-2]) == 9_000_000


def test_repeated_rows_and_no_rows(spark):
    docs, items = [(1, "red fox"), (1, "red fox"), (2, "blue"), (3, "grey")], [(7, "red"), (7, "blue")]
    got = sorted((r, d) for _, r, d, _ in ranking(docs, items, spark))
    assert got == [(1, 2), (2, 1), (3, 1)]
    assert ranking([], items, spark) == set() and ranking(docs, [], spark) == set()


def test_benchmark_items(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    got = {(r.item_id, r["rank"], r.doc_id, r.score) for r in benchmark_matches(spark, sf001).collect()}
    assert got == brute_force(docs, items)
