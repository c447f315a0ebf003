"""Exact top-k inner products against a full scan."""

from __future__ import annotations

import math

import numpy as np
import pytest

from beatline.llm import top_k


def full_scan(rows, queries, k):
    vectors = [
        (i, [math.floor(256 * x) for x in v])
        for i, v in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = set()
    for q, a in vectors:
        if q in queries:
            scores = {}
            for i, b in vectors:
                if i != q:
                    scores[i] = max(scores.get(i, -(2**62)), sum(x * y for x, y in zip(a, b)))
            best = sorted((-s, i) for i, s in scores.items())[:k]
            out |= {(q, r, i, -s) for r, (s, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("block", [8192, 40])
def test_matches_a_full_scan(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", block)
    rng = np.random.default_rng(block)
    rows = [(i, (rng.normal(size=24) * rng.choice([0.1, 1, 3])).tolist()) for i in range(400)]
    rows += [(i, rows[i % 7][1]) for i in range(400, 460)]
    rows += [(1000, None), (1010, [None] * 24), (1020, [float("nan")] * 24), (1030, [float("inf")] * 24)]
    rows += [(1040, []), (1050, [1.0, 2.0]), (1060, [0.0] * 24), rows[0]]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    got = top_k.largest_products(vectors, vectors.filter("vec_id % 10 = 0")).collect()
    want = full_scan(rows, {i for i, _ in rows if i % 10 == 0}, 5)
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in got} == want and len(got) == len(want)


def test_copies_of_blocks_do_not_pass_through_the_driver(spark, monkeypatch):
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 10)
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", 10)
    vectors = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(400)], "vec_id long, embedding array<double>")
    got = top_k.largest_products(vectors, vectors.filter("vec_id % 2 = 0"))
    assert len(got.collect()) == 1000
    assert "BroadcastExchange" not in got._jdf.queryExecution().executedPlan().toString()


def test_few_and_huge_values(spark):
    rows = [(50, [3.0e9, 1.0]), (1, [4.0e9, -1.0]), (2, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_k.largest_products(vectors, vectors.filter("vec_id = 50")).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == [(50, 1, 1), (50, 2, 2)]
    none = vectors.filter("vec_id < 0")
    assert top_k.largest_products(none, none).collect() == []


def test_embeddings(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in top_k.nearest_embeddings(spark, sf001).collect()}
    assert got == full_scan(rows, {i for i, _ in rows if i % 50 == 0}, 5)
