"""Byte-level BPE: exact round trips and equality with unsplit encoding."""

from __future__ import annotations

import hashlib

import pytest

from beatline.llm import bpe

# Made up for the test: odd texts, among them strings that look like control tokens.
ODD = [
    None,
    "",
    " ",
    "it's <|endoftext|> we'll 12ab34  \n\n x",
    "éè 你好 \U0001f600\U0001f600 \x00\x1c\x1f　 a",
    "a" * 30_000,
    "words and\tspaces \n" * 40_000,
    "x" + " " * 1_500_000 + "y",
    "\n" * 20_000,
]


def test_round_trip_of_odd_texts(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded string")
    got = {r.doc_id: r for r in bpe.encode(docs).collect()}
    assert len(got) == len(ODD)
    for i, t in enumerate(ODD):
        assert bytes(got[i].decoded) == (t or "").encode()
        assert bool(got[i].ids) == bool(t)


@pytest.mark.parametrize("most", [1, 7, 100])
def test_pieces_do_not_change_the_ids(most):
    path = bpe.rank_path()
    split = bpe._encodings(path)[0]
    for t in ODD[3:5] + ["don't  stop \t\n\n now, it's 'till 3.14 \n ", "a  b   c　　d"]:
        pieces = [p for p, _ in bpe.safe_pieces(t, most)]
        assert "".join(pieces) == t
        assert [i for p in pieces for i in split.encode_ordinary(p)] == split.encode_ordinary(t)


def test_long_white_space_is_one_match():
    path = bpe.rank_path()
    split = bpe._encodings(path)[0]
    t = "ab" + " " * 12_000 + "cd  "
    assert bpe.encode_text(t, path) == split.encode_ordinary(t)
    t = "ab" + "\n" * 12_000
    assert bpe.encode_text(t, path) == split.encode_ordinary(t)


def test_digests(spark, sf001):
    rows = bpe.token_digests(spark, sf001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        ids = bpe._encodings(bpe.rank_path())[0].encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_empty_table(spark):
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string")).collect() == []
