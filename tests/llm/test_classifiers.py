"""Quality, toxicity and licence classifiers: held-out accuracy and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from beatline.llm import licenses, quality, toxicity
from beatline.llm.text import word_hashes

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "\x00\x1f"), (5, "word " * 300_000), (5, "word"), (None, "é")]


def labelled(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}


def test_quality_on_held_out_documents(spark, sf01):
    labels = labelled(spark, sf01)
    rows = quality.document_quality(spark, sf01).collect()
    assert len(rows) == 1000 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    right = [r.predicted == labels[r.doc_id].quality for r in rows if r.held_out and r.doc_id in labels]
    assert len(right) > 80 and sum(right) / len(right) > 0.95


def test_isotonic_steps_rise():
    rng = np.random.default_rng(2)
    scores = rng.normal(size=500)
    steps, values = quality.isotonic(scores, (scores + rng.normal(size=500) > 0).astype(float))
    assert (np.diff(steps) >= 0).all() and (np.diff(values) >= 0).all() and 0 < values[0] < values[-1] < 1


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(*r, 0) for r in ODD], "doc_id long, text string, x int")
    described = quality.document_statistics(docs)
    assert len(quality.score_quality(described, None).collect()) == len(ODD)
    rows = [(quality.statistics(f"good text number {i} here").tolist(), 1.0) for i in range(40)]
    rows += [(quality.statistics("$$$ " * i).tolist(), 0.0) for i in range(1, 40)]
    model = quality.fit(spark.createDataFrame(rows, "x array<double>, label double"))
    assert all(0 < r.score < 1 for r in quality.score_quality(described, model).collect())
    assert quality.fit(spark.createDataFrame([], "x array<double>, label double")) is None


def test_toxicity_on_held_out_documents(spark, sf01):
    labels = labelled(spark, sf01)
    rows = toxicity.document_toxicity(spark, sf01).collect()
    assert len(rows) == 1000
    clean = [r.toxic_pred for r in rows if r.doc_id in labels and labels[r.doc_id].toxic == 0]
    toxic = [r.expected_severity for r in rows if r.doc_id in labels and labels[r.doc_id].toxic == 1]
    others = [r.expected_severity for r in rows if r.doc_id in labels and labels[r.doc_id].toxic == 0]
    assert sum(clean) / len(clean) < 0.02
    assert np.mean([t > o for t in toxic for o in others]) > 0.9


def test_ordinal_weights_are_shared_across_grades():
    """One feature per step of severity: its weight orders all grades."""
    rows = [np.arange(k) for k in [0, 1, 2, 3] * 50]
    model = toxicity.fit_ordinal(rows, np.array([0, 1, 2, 3] * 50), np.arange(3))
    assert (np.diff(model.thresholds) > 0).all()
    expected = [model.at_least(np.arange(k)).sum() for k in range(1, 4)]
    assert expected == sorted(expected) and expected[-1] > 2


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(*r, 0) for r in ODD], "doc_id long, text string, grade int")
    assert {r.grade for r in toxicity.severity(docs, None).collect()} == {0}
    assert toxicity.train(docs, spark.createDataFrame([(1, 1)], "doc_id long, toxic int")) is None
    texts = [(i, "you fool and idiot" if i % 2 else "kind words are said") for i in range(60)]
    learned = toxicity.train(
        spark.createDataFrame(texts, "doc_id long, text string"),
        spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int"),
    )
    got = toxicity.severity(docs, learned).collect()
    assert len(got) == len(ODD) and not any(r.toxic_pred for r in got)


@pytest.fixture(scope="module")
def licence_model():
    words = ["river", "stone", "green", "walks", "under", "the", "moon", "with", "a", "general", "public"]
    rng = np.random.default_rng(4)
    return licenses.fit([" ".join(rng.choice(words, 30)) for _ in range(200)])


def test_licences_in_paragraphs(spark, licence_model):
    mit, gpl = "Released under the MIT License.", licenses.TEMPLATES["GPL"][0]
    texts = [(1, f"a walk\n{mit}\nand more\n\n{gpl} Enjoy."), (2, "Released under the\nMIT License."), (3, "a driving license for the general public"), (4, mit * 2)]
    docs = spark.createDataFrame([(*r, "x") for r in texts + ODD[:4]], "doc_id long, text string, family string")
    got = licenses.find_licences(docs, licence_model).collect()
    found = {(r.doc_id, r.paragraph, r.family) for r in got}
    assert {(1, 1, "MIT"), (1, 4, "GPL"), (4, 0, "MIT"), (2, 0, "MIT")} <= found and {d for d, *_ in found} == {1, 2, 4}


@pytest.mark.parametrize("name", ["General", "Lesser General"])
def test_wrapped_notices(licence_model, name):
    notice = f"""
     * Copyright the authors of this library
     *
     * This library is free software: you can redistribute it and/or modify
     * it under the terms of the GNU {name} Public License as published by
     * the Free Software Foundation, either version 3 of the License, or
     */"""
    found = [(line, family) for line, family, *_ in licence_model.find(notice)]
    assert found == [(3, "LGPL" if "Lesser" in name else "GPL")]
    # No part between blank lines holds enough of a notice by itself.
    parted = notice.replace("terms of", "terms\n     *\n     * of").replace("Public", "\n     *\n     * Public")
    assert licence_model.find(parted) == []


def test_two_licences_in_one_line(licence_model):
    both = "Licensed under the MIT License and the Apache License, Version 2.0."
    assert [family for _, family, *_ in licence_model.find(both)] == ["Apache", "MIT"]
    both = (
        "This work is licensed under the GNU General Public License, version 3. This work is licensed under "
        "a Creative Commons Attribution-ShareAlike 4.0 International License."
    )
    assert [family for _, family, *_ in licence_model.find(both)] == ["CC-BY-SA", "GPL"]


def test_pruned_passages_have_no_licence(licence_model):
    """The bound that skips passages never hides one that leads `unknown`."""
    text = "\n\n".join([t for ts in licenses.TEMPLATES.values() for t in ts] + licenses.NEAR_MISSES)
    words, lines = licenses._words(text)
    starts, ends = licenses.passages(lines)
    every = np.array([licence_model.scores(words[a:b]) for a, b in zip(starts, ends)])
    leading = np.flatnonzero(every[:, 1:].max(axis=1) - every[:, 0] > licence_model.lead)
    assert len(leading) and set(leading) <= set(licence_model.leads(words, starts, ends)[1])


@pytest.mark.parametrize("sizes", [[1], [48], [49], [100, 3, 1000]])
def test_every_half_passage_lies_whole_in_one(sizes):
    lines = np.repeat(np.arange(len(sizes)) * 2, sizes)
    starts, ends = licenses.passages(lines)
    assert (ends - starts <= licenses.PASSAGE).all() and all(lines[a] == lines[b - 1] for a, b in zip(starts, ends))
    for a in range(len(lines)):
        b = min(a + licenses.PASSAGE // 2, int(np.searchsorted(lines, lines[a], side="right")))
        assert ((starts <= a) & (ends >= b)).any()


@pytest.mark.parametrize(
    "notice, family",
    [
        ("under the terms of the GNU Affero General Public License, version 3", "AGPL"),
        ("made available under the terms of the Eclipse Public License 2.0", "EPL"),
        ("Licensed under CC BY-ND 4.0.", "CC-BY-ND"),
        ("SPDX-License-Identifier: MIT", "MIT"),
        ("BSD 2-Clause License", "BSD"),
        ("Distributed under the GPL v2 or later", "GPL"),
        ("Licensed under the Zorblax Public License, Version 2.0", None),
        ("This work is licensed under the Open Harbour License", None),
    ],
)
def test_families_are_not_mistaken(licence_model, notice, family):
    """The last two licences are made up for the test."""
    for text in [notice, f"the river walks under the moon\n{notice}\nwith a green stone"]:
        assert {f for _, f, *_ in licence_model.find(text)} == ({family} if family else set())


def test_licence_model_learns_from_every_text(spark):
    rng = np.random.default_rng(8)
    words = ["river", "stone", "under", "the", "terms", "of", "general", "public", "to", "use", "work", "is"]
    texts = [" ".join(rng.choice(words, 60)) for _ in range(1500)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string")
    whole, learned = licenses.fit(texts), licenses.train(rows)
    assert np.allclose(learned.weights, whole.weights, atol=1e-3) and abs(learned.lead - whole.lead) < 0.02
    leads = []
    for text in texts:
        found, lines = licenses._words(text)
        for a, b in zip(*licenses.passages(lines)):
            features = licenses._features()[0][np.concatenate(licenses._buckets(found[a:b]))]
            if licenses._ordinary(tuple(features[features > 0].tolist())):
                scores = learned.scores(found[a:b])
                leads.append(scores[1:].max() - scores[0])
    assert len(leads) > 1500 and np.mean(np.array(leads) > learned.lead + 1e-3) <= licenses.FALSE_ALARMS


def test_document_licences(spark, sf01):
    phrases = {"Apache": "Apache License", "GPL": "GNU General Public", "MIT": "MIT License", "CC-BY-NC": "CC BY-NC"}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    want = {(d, f) for d, t in texts.items() for f, p in phrases.items() if p in t}
    assert {(r.doc_id, r.family) for r in licenses.document_licences(spark, sf01).collect()} == want


def test_word_hashes_of_long_texts(monkeypatch):
    from beatline.llm import text

    data = ("some words " * 50 + "x" * 300 + " end").encode()
    whole = word_hashes(data)
    monkeypatch.setattr(text, "PIECE_BYTES", 64)
    assert (word_hashes(data) == whole).all() and len(whole) == len(data.split())
