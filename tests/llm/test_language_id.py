"""Language identification: codes, n-gram counts, held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest

from beatline.llm import language_id


@pytest.mark.parametrize("n", [1, 2, 4, 7, 12, 40])
def test_codewords_differ(n):
    code = language_id.codewords(n)
    assert code.shape[0] == n and set(np.unique(code)) <= {-1, 1}
    apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
    assert not apart or min(apart) >= max(1, code.shape[1] // 4)


def test_wrong_bits_are_corrected():
    """With four languages a codeword survives one fully wrong bit."""
    code = language_id.codewords(4)
    model = language_id.LanguageModel(list("abcd"), code, np.eye(code.shape[1]), np.zeros(code.shape[1]), np.ones(code.shape[1]))
    for k in range(4):
        for bit in range(code.shape[1]):
            answer = 3.0 * code[k]
            answer[bit] *= -1
            assert model.scores(answer[None]).argmax() == k


def test_counts_do_not_depend_on_pieces(monkeypatch):
    text = "Ein kurzer Satz, und noch einer. " * 20
    whole = language_id.gram_counts(text)
    monkeypatch.setattr(language_id, "PIECE_BYTES", 17)
    assert np.allclose(whole, language_id.gram_counts(text))


def test_held_out_accuracy(spark, sf01):
    rows = language_id.document_languages(spark, sf01).collect()
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang").collect()}
    assert len(rows) == len(truth)
    right = [r.lang_pred == truth[r.doc_id] for r in rows if r.held_out]
    assert len(right) > 200 and sum(right) / len(right) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    rows = [(i, f"the cat and the dog {i}", "en") for i in range(20)] + [(i, f"der hund und die katze {i}", "de") for i in range(30, 50)]
    odd = [(100, None, None), (101, "", "en"), (102, "12 3.4 !!", "de"), (103, "the dog and the cat " * 100_000, None), (103, "die katze", None)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows + odd], "doc_id long, text string, lang string, score double")
    model = language_id.train(docs)
    got = [(r.doc_id, r.lang_pred) for r in language_id.identify(docs, model, ["doc_id"]).collect() if r.doc_id >= 100]
    assert sorted(got) == [(100, "und"), (101, "und"), (102, "und"), (103, "de"), (103, "en")]
    empty = docs.limit(0)
    assert language_id.train(empty) is None
    assert language_id.identify(empty, None, ["doc_id"]).collect() == []
    assert {r.lang_pred for r in language_id.identify(docs, None, ["doc_id"]).collect()} == {"und"}
