"""Shards by size: equal bytes, gapless slots, all rows kept."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from beatline.llm.sharding import document_shards, shard_by_size


def check(rows, texts, shards):
    """The laws that hold for any table."""
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in texts)
    want = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == want
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(shards))
    if rows:
        mean = sum(sizes.values()) / shards
        largest = max(r.size for r in rows)
        assert all(abs(sizes[s] - mean) <= 2 * largest for s in range(shards))


def test_hot_text_and_odd_rows(spark):
    texts = [(i, "same text " * 20) for i in range(300)]
    texts += [(1000 + i, "é" * (i % 50)) for i in range(400)]
    texts += [(5000 + i, None) for i in range(300)] + [(7, "same text " * 20), (9999, "x" * 20_000)]
    docs = spark.createDataFrame([(*t, 1, 2) for t in texts], "doc_id long, text string, size int, shard int")
    check(shard_by_size(docs, shards=5).collect(), texts, 5)


def test_equal_texts_mostly_share_a_shard(spark):
    texts = [(i, f"text {i % 100}") for i in range(2000)]
    rows = shard_by_size(spark.createDataFrame(texts, "doc_id long, text string"), shards=4).collect()
    shards = defaultdict(set)
    for r in rows:
        shards[r.doc_id % 100].add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) <= 3


def test_documents(spark, sf001):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    rows = document_shards(spark, sf001).collect()
    assert {r.law for r in rows} == {"bytes"} and {r.grown_shard for r in rows} == {None}
    check(rows, texts, 24)


def test_few_and_no_rows(spark):
    schema = "doc_id long, text string"
    assert shard_by_size(spark.createDataFrame([], schema)).collect() == []
    check(shard_by_size(spark.createDataFrame([(1, "a")], schema)).collect(), [(1, "a")], 24)
