"""The corpus pipeline: every stage's decisions take effect, clean documents stay."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_on_made_up_documents(spark, scratch_dir):
    """All texts, the credential among them, are made up for the test."""
    words = [f"alpha{i} beta{i * 7 % 31} and the gamma{i * 3 % 17}" for i in range(60)]
    draw = random.Random(1)
    clean = [(i, " ".join(draw.choices(words, k=12)), "en", "s", 1) for i in range(30)]
    item = "which of these rivers flows north through the old town in spring"
    rows = clean + [
        (100, clean[0][1], "en", "s", 1),
        (101, clean[1][1] + " tail", None, "s", 1),
        (102, "1234 5678 !!", None, "s", 1),
        (103, f"{words[3]} {item} {words[9]}", None, "s", 1),
        (104, f"{words[5]} password=abc123def {words[11]}", None, "s", 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch_dir)
        docs.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        seen[name] = {r.doc_id: r for r in docs.collect()}
    ids = {r[0] for r in clean}
    assert set(seen["language"]) == ids | {100, 101, 103, 104} and seen["language"][103].lang == "en"
    assert set(seen["near_duplicates"]) == ids | {103, 104}
    assert set(seen["decontamination"]) == set(seen["secrets"]) == set(seen["tokens"]) == ids | {104}
    assert "[secret]" in seen["secrets"][104].text and "abc123def" not in seen["secrets"][104].text
    assert all(r.exact and r.n_tokens == len(r.ids) for r in seen["tokens"].values())


def test_corpus_without_language_labels(spark, scratch_dir):
    rows = [(1, "some words", None), (2, "12 34 !!", None), (3, "\u6587\u5b57", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch_dir)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3]


CLASHING = ["score", "lang_pred", "ambiguous", "node", "component", "ids", "decoded", "spans", "n_tokens"]


def test_clashing_columns_odd_texts_and_no_rows(spark, scratch_dir):
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in CLASHING)
    rest = tuple(range(len(CLASHING)))
    texts = ["the long road to the old mill " * 5, "a b", None, "", "word " * 300_000]
    rows = [(i, t, "en" if i % 2 else None, None, None, *rest) for i, t in enumerate(texts * 2)]
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame(rows, schema)
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs, empty = stage(spark, docs, scratch_dir), stage(spark, empty, scratch_dir)
        if name != "tokens":
            assert docs.schema.names == empty.schema.names == [f.split()[0] for f in schema.split(", ")]
            assert {tuple(r)[5:] for r in docs.collect()} == {rest}
        docs.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        assert empty.collect() == []
    assert len({r.doc_id % 5 for r in docs.collect()}) == docs.count() == 3


def test_run(spark, sf001):
    rows = corpus_pipeline.run(spark, sf001).collect()
    assert 100 < len(rows) < 200 and all(r.exact for r in rows)
