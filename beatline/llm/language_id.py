"""Language identification by error-correcting output codes.

Every language gets a codeword.  One binary classifier per bit, fed with hashed
letter n-grams, predicts that bit; the language whose codeword loses least
against all bits wins.  A few wrong bits are thereby corrected, and a text far
from every codeword, or between two, is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.llm.text import PIECE_BYTES, documents, held_out, id_hash, map_texts

UNKNOWN = "und"
BUCKETS_LOG2 = 12
BUCKETS = 1 << BUCKETS_LOG2
# Labelled documents that the classifiers learn from, about as many of each language.
SAMPLE_DOCS = 3_000
# A text whose best language scores less than this is ambiguous.
CLEAR_SCORE = 0.5

# n-gram length -> odd multipliers, one per byte.
_GRAMS = {
    2: (0x9E3779B1, 0x85EBCA77),
    3: (0xC2B2AE3D, 0x27D4EB2F, 0x165667B1),
    4: (0x9E3779F9, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB4D),
}
# ASCII characters other than letters count as spaces.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def has_letters(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def gram_counts(text: str) -> np.ndarray:
    """Hashed counts of letter n-grams, scaled so that texts of any length compare."""
    data = text.lower().encode().translate(_LETTERS)
    counts = np.zeros(BUCKETS)
    for at in range(0, len(data), PIECE_BYTES):
        for n, factors in _GRAMS.items():
            # A piece reads on into the next one, so that no n-gram is lost.
            b = np.frombuffer(data[at : at + PIECE_BYTES + n - 1], dtype=np.uint8).astype(np.uint32)
            if len(b) >= n:
                mixed = sum(b[i : len(b) - n + 1 + i] * np.uint32(f) for i, f in enumerate(factors))
                counts += np.bincount(mixed >> np.uint32(32 - BUCKETS_LOG2), minlength=BUCKETS)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def codewords(n: int) -> np.ndarray:
    """A matrix of +1 and -1 with one row per language.

    Up to seven languages get the exhaustive code: every way to part them in
    two.  More get random partings, the best of several draws by the least
    distance between two codewords.
    """
    if n <= 7:
        bits = [[1] + [1 if part >> i & 1 else -1 for i in range(n - 1)] for part in range(2 ** (n - 1) - 1)]
        return np.array(bits or [[1] * n]).T
    draw = np.random.default_rng(n)
    tries = [draw.choice([-1, 1], size=(n, int(10 * np.log2(n)))) for _ in range(50)]
    return max(tries, key=lambda code: -(code @ code.T - 1e9 * np.eye(n)).max())


@dataclass
class LanguageModel:
    """One linear classifier per code bit, the codewords, and a weight for each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def scores(self, grams: np.ndarray) -> np.ndarray:
        """Share of belief in each language for every row of `grams`."""
        margins = grams @ self.weights + self.bias
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]) @ self.trust
        belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return belief / belief.sum(axis=1, keepdims=True)


def fit(grams: np.ndarray, labels: list[str], steps: int = 80, decay: float = 1e-5) -> LanguageModel:
    """Train all bit classifiers together by accelerated gradient descent."""
    languages = sorted(set(labels))
    code = codewords(len(languages))
    target = code[[languages.index(x) for x in labels]]
    share = np.unique(labels, return_counts=True)[1]
    balance = np.array([1 / share[languages.index(x)] for x in labels])[:, None]
    balance /= balance.sum()
    weights, bias = np.zeros((grams.shape[1], code.shape[1]), dtype=np.float32), np.zeros(code.shape[1])
    ahead, speed = weights, 3.0
    for k in range(steps):
        slope = -target * balance / (1 + np.exp(np.clip(target * (grams @ ahead + bias), -30, 30)))
        new = ahead - speed * 4 * (grams.T @ slope.astype(np.float32) + decay * ahead)
        bias = bias - speed * slope.sum(axis=0)
        ahead = new + (k / (k + 3)) * (new - weights)
        weights = new
    right = (np.sign(grams @ weights + bias) == target).mean(axis=0)
    trust = np.clip(2 * right - 1, 0.05, 1)
    return LanguageModel(languages, code, weights, bias, trust / trust.mean())


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Learn from at most about SAMPLE_DOCS of the labelled documents, the same
    number of each language where there are enough.  None without any label."""
    usable = docs.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        id_col, text_col, F.col(lang_col).alias("_lang")
    )
    sizes = {r["_lang"]: r["count"] for r in usable.groupBy("_lang").count().collect()}
    if not sizes:
        return None
    chance = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, SAMPLE_DOCS / len(sizes) / n)])
    sample = usable.filter(id_hash(F.col(id_col)) < chance[F.col("_lang")])

    def work(texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([gram_counts(t).tobytes() for t in texts], type=pa.binary())]

    found = map_texts(sample, ["_lang"], text_col, [T.StructField("grams", T.BinaryType())], work)
    rows = found.limit(2 * SAMPLE_DOCS).collect()
    if not rows:
        return None
    return fit(np.stack([np.frombuffer(r.grams, dtype=np.float32) for r in rows]), [r["_lang"] for r in rows])


FIELDS = [
    T.StructField("lang_pred", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("ambiguous", T.BooleanType()),
]


def identify(docs: DataFrame, model: LanguageModel | None, keep: list[str], text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Output: the columns `keep`, then lang_pred, score (belief in it, 0 to 1) and
    ambiguous.  A text that is null or has no letters gives `und` with score 0,
    and so does every text when there is no model.
    """

    def work(texts: list[str | None]) -> list[pa.Array]:
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        known = [i for i, t in enumerate(texts) if model and has_letters(t)]
        if known:
            belief = model.scores(np.stack([gram_counts(texts[i]) for i in known]))
            for i, row in zip(known, belief):
                names[i], scores[i] = model.languages[row.argmax()], min(1.0, float(row.max()))
        return [pa.array(names, type=pa.string()), pa.array(scores), pa.array([s < CLEAR_SCORE for s in scores])]

    return map_texts(docs, keep, text_col, FIELDS, work)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = documents(spark, sf_dir)
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    found = identify(docs, model, ["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
