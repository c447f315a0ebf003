"""Benchmark leaks against plain dynamic programming over every position."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from beatline.llm import decontamination as leaks


def plain_distance(item, text):
    """Least edits between `item` and any stretch of `text`."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


@pytest.mark.parametrize("seed", range(40))
def test_bit_parallel_distance(seed):
    draw = random.Random(seed)
    item = draw.choices(range(5), k=draw.randint(1, 80))
    text = draw.choices(range(5), k=draw.randint(0, 100))
    assert leaks.edit_distance(item, text) == plain_distance(item, text)


def edited(words, edits, draw):
    words = list(words)
    for _ in range(edits):
        at = draw.randrange(len(words))
        words[at : at + draw.randint(0, 1)] = draw.choice([[], ["new"], ["other"]])
    return words


def test_every_leak_within_the_budget_is_found(spark):
    draw = random.Random(1)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [draw.choices(vocabulary, k=draw.randint(5, 60)) for _ in range(30)]
    rows = []
    for i in range(200):
        words = draw.choices(vocabulary, k=draw.randint(0, 60))
        item = draw.choice(items)
        rows.append(words + edited(item, i % 14, draw) + draw.choices(vocabulary, k=20))
    docs = spark.createDataFrame([(i, " ".join(r), 0) for i, r in enumerate(rows)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.n_edits for r in leaks.find_leaks(docs, benchmark).collect()}
    want = {}
    for i, text in enumerate(rows):
        for k, item in enumerate(items):
            distance = plain_distance(item, text)
            if distance <= leaks.error_budget(len(item)):
                want[i, k] = distance
    assert len(want) > 80 and got.keys() == want.keys()
    assert all(got[k] >= want[k] for k in want)


@pytest.mark.parametrize("n", [5, 7, 10, 11, 15, 40])
def test_a_fifth_of_the_words_may_be_edited(n):
    words = [f"w{i}" for i in range(n)]
    items = leaks.Items([(1, " ".join(words))])
    for shift in range(n):
        copy = list(words)
        for k in range(n // 5):
            copy[(shift + k * n // (n // 5)) % n] = "new"
        assert [(k, edits) for k, edits, _ in leaks.find_items("so " + " ".join(copy) + " then", items)] == [(0, n // 5)]


@pytest.mark.parametrize("seed", range(20))
def test_items_are_cut_where_pieces_are_rarest(seed):
    draw = random.Random(seed)
    size, pieces = draw.randint(1, 4), draw.randint(1, 4)
    counts = np.array([draw.randint(1, 9) for _ in range(size * pieces + draw.randint(0, 5) - size + 1)])
    starts = leaks.rarest_starts(counts, size, pieces)
    apart = [c for c in itertools.combinations(range(len(counts)), pieces) if all(b - a >= size for a, b in zip(c, c[1:]))]
    assert tuple(starts) in apart
    assert counts[starts].sum() == min(counts[list(c)].sum() for c in apart)


def test_long_items_are_cut_in_sections():
    starts = leaks.rarest_starts(np.ones(100_000 - 3, dtype=int), 4, 20_001)
    assert len(starts) == 20_001 and (np.diff(starts) >= 4).all() and starts[-1] <= 100_000 - 4


def test_a_shared_opening_leads_to_no_item():
    opening = "which of these is".split()
    texts = [" ".join(opening + [f"w{i}x{k}" for k in range(34)]) for i in range(5000)]
    items = leaks.Items(list(enumerate(texts)))
    words = leaks.split_words(" ".join(opening * 40))
    assert len(list(items.hits(words))) == 0
    assert [(k, edits) for k, edits, _ in leaks.find_items(texts[77], items)] == [(77, 0)]


def test_short_items_and_scripts_without_spaces():
    """The items are made up for the test."""
    texts = ["Who knows?", "\u6cd5\u56fd\u7684\u9996\u90fd\u662f\u54ea\u91cc\uff1f", "\u0e40\u0e21\u0e37\u0e2d\u0e07\u0e2b\u0e25\u0e27\u0e07", "yes"]
    items = leaks.Items(list(enumerate(texts)))
    for k, text in enumerate(texts):
        around = f"so, {text} then" if text.isascii() else f"\u6211\u4eec{text.strip(chr(0xff1f))}\u5462\u3002"
        assert [(i, edits) for i, edits, _ in leaks.find_items(around, items)] == [(k, 0)]
    assert leaks.find_items("who else knows", items) == []


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(leaks, "ITEMS_PER_PASS", 2)
    item = "What is the capital of France, and why?"
    docs = [(1, "x " * 50_000 + "what IS the capital -- of france and why"), (1, item), (2, None), (3, ""), (4, "the capital of"), (None, item)]
    items = [(1, item), (2, None), (3, ""), (4, "yes"), (5, "not there at all my friend")]
    got = leaks.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.n_edits) for r in got) == [(0, 1, 0), (1, 1, 0), (1, 1, 0)]
    none = spark.createDataFrame([], "item_id long, text string")
    assert leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), none).collect() == []


def test_documents(spark, sf001):
    texts = {r.doc_id: " ".join(r.text.split()) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    items = {r.item_id: " ".join(r.text.split()) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    exact = {(d, i) for d, t in texts.items() for i, item in items.items() if item in t}
    got = {(r.doc_id, r.item_id) for r in leaks.benchmark_leaks(spark, sf001).collect()}
    assert exact <= got and len(got) <= len(exact) + 3
