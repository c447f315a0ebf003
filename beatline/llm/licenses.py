"""Licence statements in text: a trained classifier names the family, a template confirms it.

Adjoining lines with words form a paragraph; comment signs don't count.  A
logistic regression over hashed word n-grams scores every passage of a
paragraph; passages overlap, so that each statement lies whole in one of them.
Where families lead `unknown` by enough, the stretches that hold most word pairs
of these families' templates are looked up, also across line breaks, and the
classifier has the last word on each stretch.

It learns families from varied forms of the templates below, and `unknown` from
every passage of the corpus and from notices of licences that don't exist.  How
sure it must be is set on every passage as well, so that ordinary text almost
never passes.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.llm.text import documents, map_texts, plain_bytes, shingle_hashes, word_hashes
from beatline.operators.storage import cut_lineage

# Names of each family, as they stand behind "licensed under the" and the like.
NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU Affero General Public License, version 3", "AGPL", "AGPLv3", "AGPL-3.0"],
    "Apache": ["Apache License", "Apache License, Version 2.0", "Apache-2.0"],
    "BSD": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-3-Clause"],
    "CC-BY": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-ND": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-ND": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "EPL": ["Eclipse Public License", "Eclipse Public License 2.0", "EPL-2.0"],
    "GPL": ["GNU General Public License", "GNU General Public License, version 3", "GPL", "GPLv2", "GPLv3", "GPL-2.0", "GPL-3.0"],
    "LGPL": ["GNU Lesser General Public License", "GNU Lesser General Public License, version 3", "LGPL", "LGPLv3", "LGPL-2.1", "LGPL-3.0"],
    "MIT": ["MIT License", "MIT"],
    "MPL": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"],
}
# Ways to put a name; the licence's own name is a statement where it is long enough to be clear.
PHRASES = [
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the {}",
    "This work is licensed under the {}",
    "under the terms of the {}",
    "SPDX-License-Identifier: {}",
]
# Wording that says more than a name.
WORDING = {
    "AGPL": ["redistribute it and/or modify it under the terms of the GNU Affero General Public License"],
    "Apache": ["you may not use this file except in compliance with the Apache License"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "EPL": ["made available under the terms of the Eclipse Public License"],
    "GPL": ["redistribute it and/or modify it under the terms of the GNU General Public License"],
    "LGPL": ["redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}


def _templates(family: str) -> list[str]:
    names = NAMES[family]
    alone = [n for n in names if len(n.split()) > 1]
    if family.startswith("CC"):
        phrases = ["Licensed under {}", "This work is licensed under a {}", "SPDX-License-Identifier: {}"]
    else:
        phrases = [*PHRASES, "Licensed under {}", "Released under {}"]
    return WORDING.get(family, []) + alone + [p.format(n) for n in names for p in phrases]


TEMPLATES = {family: _templates(family) for family in NAMES}
FAMILIES = ["unknown", *TEMPLATES]
# Everyday sentences that share words with licences.
NEAR_MISSES = [
    "She got her driving license in version two of the test.",
    "The general public was free to use the work in this form.",
    "The MIT students released a copy of the film.",
    "An Apache helicopter landed with or without permission.",
    "Creative people attend the international commons meeting.",
    "Please read the license before you use this file.",
]
# Notices of licences outside the families; {} becomes a made-up name.
ALIEN = [
    "Licensed under the {} License, Version 2.0.",
    "Released under the {} Public License.",
    "This work is licensed under the {} License.",
    "under the terms of the {} General License, version 3",
    "made available under the terms of the {} Public License 1.0",
    "SPDX-License-Identifier: {}",
    "Distributed under the GNU {} License",
    "you may not use this file except in compliance with the {} License",
]

BUCKETS_LOG2 = 20
VARIANTS = 160
# Passages that the classifier judges, in words; the next one begins half a passage on.
PASSAGE = 48
# What all ordinary passages together count for, in made-up notices.
ORDINARY = 1_500
# Kinds of passages that one task goes through in each step of the training.
TASK_ROWS = 100_000
# Share of ordinary passages that may pass the classifier.
FALSE_ALARMS = 0.001
# Steps in which the lead is set, for each unit of the score, and the highest lead.
LEAD_STEPS, MOST_LEAD = 100, 100
# Share of a template's word pairs that must be in a statement.
CONFIRMED = 0.7
# Words a statement may span, as a multiple of its template's words.
REACH = 2

_BREAK = b" \x01 "
_BREAK_HASH = word_hashes(_BREAK)[0]


def _buckets(words: np.ndarray) -> list[np.ndarray]:
    """Feature numbers of the pairs and of the triples of a word sequence.

    Single words don't count: some are everyday words of another language, like "mit".
    """
    out, grams = [], words
    for n in (2, 3):
        grams = grams[:-1] * np.uint64(0x9FB21C651E98DF25) + words[n - 1 :]
        out.append((grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKETS_LOG2)).astype(np.int64))
    return out


@lru_cache(maxsize=1)
def _template_pairs() -> dict[str, list[np.ndarray]]:
    return {f: [np.unique(shingle_hashes(word_hashes(plain_bytes(t)), 2)) for t in ts] for f, ts in TEMPLATES.items()}


@lru_cache(maxsize=1)
def _pair_table() -> tuple[np.ndarray, np.ndarray, list[tuple[str, np.ndarray]]]:
    """All templates' word pairs in order, a table of their first bits, and each template's pairs."""
    templates = [(f, t) for f, ts in _template_pairs().items() for t in ts]
    pairs = np.unique(np.concatenate([t for _, t in templates]))
    first = np.zeros(1 << 16, dtype=bool)
    first[pairs >> np.uint64(48)] = True
    return pairs, first, [(f, np.isin(pairs, t)) for f, t in templates]


def candidates(words: np.ndarray, lines: np.ndarray, families: set[str]) -> list[tuple[int, int, str, float]]:
    """(first word, end, family, similarity) of each stretch that holds enough of a families' template.

    `lines` has the line of each word; a stretch never reaches over a line without words.
    """
    if len(words) < 2:
        return []
    pairs, first, templates = _pair_table()
    found = shingle_hashes(words, 2)
    at = np.flatnonzero(first[found >> np.uint64(48)] & (np.diff(lines) < 2))
    number = np.searchsorted(pairs, found[at]).clip(max=len(pairs) - 1)
    at, number = at[pairs[number] == found[at]], number[pairs[number] == found[at]]
    present = np.zeros(len(pairs), dtype=bool)
    present[number] = True
    paragraph = np.cumsum(np.diff(lines, prepend=lines[0]) > 1)
    out = []
    for family, wanted in templates:
        size = int(wanted.sum())
        if family not in families or (wanted & present).sum() < CONFIRMED * size:
            continue
        mine = wanted[number]
        places, kinds = at[mine], number[mine].tolist()
        last = np.minimum(places + REACH * (size + 1), np.searchsorted(paragraph, paragraph[places], side="right"))
        stops = np.searchsorted(places, last).tolist()
        places, hits = places.tolist(), []
        for k, stop in enumerate(stops):
            if stop - k >= CONFIRMED * size:
                seen: dict[int, int] = {}
                for j in range(k, stop):
                    seen.setdefault(kinds[j], places[j])
                if len(seen) >= CONFIRMED * size:
                    hits.append((-len(seen) / size, max(seen.values()) + 2 - places[k], places[k]))
        out += [(a, a + n, family, -share) for share, n, a in _apart(sorted(hits), len(words))]
    return out


def _apart(hits: list[tuple[float, int, int]], words: int) -> list[tuple[float, int, int]]:
    """The hits (.., length, first word) that overlap none before them in the list."""
    taken, out = np.zeros(words if hits else 0, dtype=bool), []
    for hit in hits:
        _, n, a = hit
        if not taken[a : a + n].any():
            taken[a : a + n] = True
            out.append(hit)
    return out


@lru_cache(maxsize=1)
def _features() -> tuple[np.ndarray, int]:
    """A number for each n-gram bucket of a notice, 0 for all others, and how many numbers there are.

    Words that no notice holds carry no weight, so a short notice counts in full in any passage.
    """
    notices = [t for ts in TEMPLATES.values() for t in ts] + NEAR_MISSES + [t.format("\n") for t in ALIEN]
    used = [b for t in notices for line in t.split("\n") if line.strip() for b in _buckets(word_hashes(plain_bytes(line)))]
    used = np.unique(np.concatenate(used))
    numbers = np.zeros(1 << BUCKETS_LOG2, dtype=np.int32)
    numbers[used] = np.arange(1, len(used) + 1)
    return numbers, len(used) + 1


def _summed(values: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum the values of all n-grams that lie whole in each passage."""
    total = np.zeros(len(starts))
    for n, found in enumerate(_buckets(words), 1):
        sums = np.zeros(len(found) + 1)
        np.cumsum(values[_features()[0][found]], out=sums[1:])
        total += sums[np.maximum(ends - n, starts).clip(max=len(found))] - sums[starts.clip(max=len(found))]
    return total


def passages(lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of every passage; none reaches over a line without words."""
    if not len(lines):
        return np.zeros(0, dtype=int), np.zeros(0, dtype=int)
    first = np.flatnonzero(np.diff(lines, prepend=lines[0] - 2) > 1)
    last = np.append(first[1:], len(lines))
    many = np.maximum(-(-(last - first) * 2 // PASSAGE) - 1, 1)
    number = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    starts = np.repeat(first, many) + number * (PASSAGE // 2)
    return starts, np.minimum(starts + PASSAGE, np.repeat(last, many))


@dataclass
class LicenceModel:
    """Weights per feature and family, and the lead over `unknown` that counts."""

    weights: np.ndarray
    bias: np.ndarray
    lead: float = 0.0

    def __post_init__(self) -> None:
        # The most that a feature can add to any family's lead.
        self.hope = (self.weights[:, 1:] - self.weights[:, :1]).max(axis=1)

    def leads(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of the passages that may lead `unknown` by enough, and their numbers."""
        hope = _summed(self.hope, words, starts, ends) + (self.bias[1:] - self.bias[0]).max()
        left = np.flatnonzero(hope > self.lead - 1e-3)
        rows = [self.scores(words[starts[p] : ends[p]]) for p in left]
        return np.array(rows).reshape(len(left), len(FAMILIES)), left

    def scores(self, words: np.ndarray) -> np.ndarray:
        """Score of each family for a whole sequence of words."""
        return self.weights[_features()[0][np.concatenate(_buckets(words))]].sum(axis=0) + self.bias

    def find(self, text: str | None) -> list[tuple[int, str, float, float]]:
        """(line from 0, family, probability, template similarity) of each statement."""
        if not text:
            return []
        words, lines = _words(text)
        starts, ends = passages(lines)
        if not len(words):
            return []
        hits: dict[tuple[int, int, str], tuple[float, float]] = {}
        for scores, k in zip(*self.leads(words, starts, ends)):
            named = {f for f, s in zip(FAMILIES[1:], scores[1:]) if s - scores[0] > self.lead}
            a, b = starts[k], ends[k]
            for start, end, family, likeness in candidates(words[a:b], lines[a:b], named) if named else []:
                # The words around a short name can belong to another licence's name.
                around = self.scores(words[max(a, a + start - 2) : min(b, a + end + 2)])
                if FAMILIES[int(around.argmax())] == family and around.max() - around[0] > self.lead:
                    share = np.exp(around - around.max())
                    hits[int(a + start), int(a + end), family] = (likeness, float(1 / share.sum()))
        out = []
        for family in {f for _, _, f in hits}:
            mine = [(-likeness, a - b, a) for (a, b, f), (likeness, _) in hits.items() if f == family]
            for likeness, size, a in sorted(mine):
                if not any(a < d and c < a - size for c, d, f, *_ in out if f == family):
                    out.append((a, a - size, family, hits[a, a - size, family][1], -likeness))
        return sorted((int(lines[a]), family, chance, likeness) for a, _, family, chance, likeness in out)


def _words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Words of a text and the line of each."""
    words = word_hashes(_BREAK + plain_bytes(text).replace(b"\n", _BREAK))
    real = words != _BREAK_HASH
    return words[real], (np.cumsum(~real) - 1)[real]


def variants() -> list[tuple[str, float, int]]:
    """Templates and notices that belong to no family: text, share of a passage around it, and class."""
    draw = random.Random(7)

    def framed(notice: str, family: int) -> tuple[str, float, int]:
        return notice, draw.choice([0, 0.3, 1]) * max(1 - len(notice.split()) / PASSAGE, 0), family

    def name() -> str:
        return "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(3, 9)))

    out = [framed(t, 0) for t in NEAR_MISSES for _ in range(VARIANTS // 8)]
    out += [framed(t.format(name()), 0) for t in ALIEN for _ in range(VARIANTS // 2)]
    for family, templates in TEMPLATES.items():
        out += [framed(templates[k % len(templates)], FAMILIES.index(family)) for k in range(VARIANTS)]
    return out


@lru_cache(maxsize=1)
def _template_shares() -> np.ndarray:
    """What each feature adds to the share of each template's word pairs."""
    numbers, size = _features()
    pairs = [np.unique(numbers[_buckets(word_hashes(plain_bytes(t)))[0]]) for ts in TEMPLATES.values() for t in ts]
    shares = np.zeros((size, len(pairs)))
    for k, found in enumerate(p for p in pairs if len(p)):
        shares[found, k] = 1 / len(found)
    return shares


@lru_cache(maxsize=1 << 16)
def _ordinary(features: tuple[int, ...]) -> bool:
    """False where half of a template's word pairs are there: the passage may be a notice."""
    return not features or _template_shares()[list(set(features))].sum(axis=0).max() < 0.5


def ordinary_passages(text: str | None) -> Counter[tuple[int, ...]]:
    """How many ordinary passages of a whole text hold the same features, for each set of them."""
    words, lines = _words(text or "")
    starts, ends = passages(lines)
    held: list[list[int]] = [[] for _ in starts]
    for n, found in enumerate(_buckets(words), 1):
        number = _features()[0][found]
        at = np.flatnonzero(number)
        number = number[at].tolist()
        first, last = np.searchsorted(at, starts), np.searchsorted(at, np.maximum(ends - n, starts))
        for k in np.flatnonzero(last > first).tolist():
            held[k] += number[first[k] : last[k]]
    counts = Counter(tuple(sorted(h)) for h in held)
    return Counter({features: n for features, n in counts.items() if _ordinary(features)})


@dataclass
class Passages:
    """Ordinary passages by their features: the row and number of each feature, and passages in each row."""

    row: np.ndarray
    feature: np.ndarray
    counts: np.ndarray

    def scores(self, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
        each = [np.bincount(self.row, w[self.feature], len(self.counts)) for w in weights.T]
        return np.stack(each, axis=1) + bias

    def sums(self, values: np.ndarray, size: int) -> np.ndarray:
        """Sum the rows' values for each feature; the last line sums all rows."""
        each = [np.bincount(self.feature, v[self.row], size) for v in values.T]
        return np.vstack([np.stack(each, axis=1), values.sum(axis=0)])


# Sums what a function makes of each part of the ordinary passages: (function, shape of its result).
Total = Callable[[Callable[[Passages], np.ndarray], tuple[int, ...]], np.ndarray]


def _chances(scores: np.ndarray) -> np.ndarray:
    chance = np.exp(scores - scores.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def learn(total: Total, steps: int = 80) -> LicenceModel:
    """Train on the template variants and on all ordinary passages, which also set the lead."""
    numbers, size = _features()
    many = len(FAMILIES)
    usual = total(lambda p: p.sums(p.counts[:, None], size), (size + 1, 1))[:, 0]
    n, usual = usual[-1], usual[:-1] / max(usual[-1], 1)
    texts, room, classes = zip(*variants())
    # Ordinary text around a notice adds what it holds on average.
    made = np.outer(room, usual)
    for k, text in enumerate(texts):
        np.add.at(made[k], numbers[np.concatenate(_buckets(word_hashes(plain_bytes(text))))], 1)
    made[:, 0] = 0
    truth = np.eye(many)[list(classes)]
    sizes = truth.sum(axis=0) + np.eye(many)[0] * (ORDINARY if n else 0)
    balance = (truth / sizes).sum(axis=1, keepdims=True) / many
    each = ORDINARY / max(n, 1) / sizes[0] / many
    weights, bias = np.zeros((size, many)), np.zeros(many)
    squares = np.full_like(weights, 1e-8)
    for _ in range(steps):

        def ordinary_slope(p: Passages, weights: np.ndarray = weights, bias: np.ndarray = bias) -> np.ndarray:
            return p.sums((np.eye(many)[0] - _chances(p.scores(weights, bias))) * p.counts[:, None] * each, size)

        wrong = (truth - _chances(made @ weights + bias)) * balance
        slope = np.vstack([made.T @ wrong, wrong.sum(axis=0)]) + total(ordinary_slope, (size + 1, many))
        change = slope[:-1] - 1e-5 * weights
        squares = squares + change**2
        weights = weights + 0.1 * change / np.sqrt(squares)
        bias = bias + 0.5 * slope[-1]
    weights[0] = 0
    model = LicenceModel(weights.astype(np.float32), bias.astype(np.float32))

    def leads(p: Passages) -> np.ndarray:
        scores = p.scores(weights, bias)
        step = np.ceil((scores[:, 1:].max(axis=1) - scores[:, 0]) * LEAD_STEPS).clip(0, LEAD_STEPS * MOST_LEAD)
        return np.bincount(step.astype(int), p.counts, LEAD_STEPS * MOST_LEAD + 1)

    # The smallest lead that no more than the allowed share of all passages exceeds.
    passed = np.cumsum(total(leads, (LEAD_STEPS * MOST_LEAD + 1,)))
    model.lead = float(np.searchsorted(passed, (1 - FALSE_ALARMS) * n)) / LEAD_STEPS
    return model


def _passages(features: pa.ListArray, counts: pa.Array) -> Passages:
    sizes = np.diff(features.offsets.to_numpy())
    return Passages(np.repeat(np.arange(len(sizes)), sizes), features.flatten().to_numpy(), counts.to_numpy().astype(float))


def fit(texts: list[str]) -> LicenceModel:
    """Learn from texts at hand."""
    found = sum((ordinary_passages(t) for t in texts), Counter())
    rows = _passages(pa.array(list(found), type=pa.list_(pa.int32())), pa.array(list(found.values()), type=pa.int64()))
    return learn(lambda part, shape: part(rows))


def train(docs: DataFrame, text_col: str = "text") -> LicenceModel:
    """Learn from every passage of the corpus.

    Passages with the same features become one row with their number.  Each step of
    the training sums over these rows where they lie; only the sums reach the driver.
    """
    kind = pa.list_(pa.struct([("features", pa.list_(pa.int32())), ("n", pa.int64())]))

    def work(texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([[{"features": f, "n": n} for f, n in ordinary_passages(t).items()] for t in texts], type=kind)]

    found = T.StructField("found", T.DataType.fromDDL("array<struct<features:array<int>,n:bigint>>"))
    each = map_texts(docs.select(text_col), [], text_col, [found], work).select(F.inline("found"))
    rows = cut_lineage(each.groupBy("features").agg(F.sum("n").alias("n")))
    rows = cut_lineage(rows.repartition(1 + rows.count() // TASK_ROWS))

    def total(part: Callable[[Passages], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = sum((part(_passages(*b.columns)) for b in batches if b.num_rows), np.zeros(shape))
            yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], type=pa.binary())], ["sums"])

        return sum((np.frombuffer(r.sums).reshape(shape) for r in rows.mapInArrow(run, "sums binary").collect()), np.zeros(shape))

    return learn(total)


def find_licences(
    docs: DataFrame, model: LicenceModel | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Licence statements in every whole text.

    Output, one row per statement: id, paragraph (number from 0 of the line where
    the statement begins), family, probability, similarity (share of the
    template's word pairs).  Null and empty texts have none, and an empty table
    gives no rows; repeated rows are searched each.  Without a `model` one is
    trained on the corpus.
    """
    model = model or train(docs, text_col)

    def work(texts: list[str | None]) -> list[pa.Array]:
        names = ["paragraph", "family", "probability", "similarity"]
        kind = pa.struct(list(zip(names, [pa.int32(), pa.string(), pa.float64(), pa.float64()])))
        return [pa.array([[dict(zip(names, s)) for s in model.find(t)] for t in texts], type=pa.list_(kind))]

    kind = "array<struct<paragraph:int,family:string,probability:double,similarity:double>>"
    found = map_texts(docs, [id_col], text_col, [T.StructField("_found", T.DataType.fromDDL(kind))], work)
    return found.select(id_col, F.explode("_found").alias("_licence")).select(id_col, "_licence.*")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence statement in the documents."""
    return find_licences(documents(spark, sf_dir))
