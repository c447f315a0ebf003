"""Near-duplicates against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from beatline.llm import near_dedup

WORDS = [f"w{i}" for i in range(400)]


def plain_set(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}


def brute_force(rows, words, percent):
    sets = [(i, plain_set(t, words)) for i, t in rows]
    group = {i: i for i, _ in rows}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for k, (i, a) in enumerate(sets):
        for j, b in sets[k + 1 :]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = find(i), find(j)
                group[max(x, y)] = min(x, y)
    return {i: (len(s), find(i), find(i) == i) for i, s in sets}


def made_up_corpus(seed):
    """Texts with chains of small edits, exact copies, short texts and odd white space."""
    draw = random.Random(seed)
    rows = []
    for _ in range(25):
        text = draw.choices(WORDS, k=draw.choice([3, 8, 30, 120]))
        for _ in range(draw.choice([1, 2, 8])):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(draw.choice([0, 1, 2])):
                text[draw.randrange(len(text))] = draw.choice(WORDS)
    rows += [None, "", " \t\n", "One", "one", "a b", "A  b", "é É", "x\x0by\x0cz q", "x y z\rq", "a\xa0b c d"]
    draw.shuffle(rows)
    return list(enumerate(rows, 10))


@pytest.mark.parametrize("words, percent, block", [(3, 85, 4_000_000), (5, 80, 20_000)])
def test_groups_match_brute_force(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    rows = made_up_corpus(words)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, digest int, node string")
    got = near_dedup.group_near_duplicates(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_force(rows, words, percent)
    assert len(got) == len(rows)


def test_hot_group_of_near_copies(spark):
    """Hundreds of copies that each differ from the first text by their own words."""
    base = [f"b{i}" for i in range(200)]
    rows = [(i, " ".join(base[: 3 * i % 190] + [f"own{i}"] + base[3 * i % 190 :])) for i in range(300)]
    got = near_dedup.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(1)
    for size in (8, 60, 2000):
        a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2))
        b = np.unique(np.append(a[: int(size * 0.9)], rng.integers(0, 2**63, size // 10, dtype=np.uint64) * np.uint64(2)))
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert abs((near_dedup.sketch(a) == near_dedup.sketch(b)).mean() - true) < 0.2


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert near_dedup.group_near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c d e f g"), (1, "a b c d e f g"), (None, "alone here"), (2, "other text")]
    got = near_dedup.group_near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (0, 1, False), (1, 1, True), (2, 2, True)]
