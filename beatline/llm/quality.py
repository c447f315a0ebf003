"""Document quality from text statistics, by a kernel method in linear form.

Random Fourier features turn the Gaussian kernel over document statistics into
an inner product, so that ridge regression on quality labels needs only sums
over the rows.  Every partition sums its own part of the normal equations.  An
isotonic fit on rows kept apart then turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.llm.text import bounded_sample, documents, held_out, id_hash, map_texts, word_hashes
from beatline.operators.storage import cut_lineage

# Labelled documents that the model learns from, and into how many partial sums they go.
SAMPLE_DOCS = 20_000
SAMPLE_PARTS = 16
WAVES = 256
RIDGE = 1e-3
# Share of the sample kept for calibration.
CALIBRATION = 0.25

_CLASSES = {
    "letter": bytes(range(65, 91)) + bytes(range(97, 123)),
    "upper": bytes(range(65, 91)),
    "digit": b"0123456789",
    "white": b" \t\n\r\x0b\x0c",
    "stop": b".,;:'\"-()",
    "mark": b"!?",
    "sign": b"#$%&*+/<=>@[\\]^_`{|}~",
    "wide": bytes(range(128, 256)),
}
_IN_CLASS = np.zeros((256, len(_CLASSES)))
for _k, _members in enumerate(_CLASSES.values()):
    _IN_CLASS[list(_members), _k] = 1
N_STATISTICS = len(_CLASSES) + 10


def statistics(text: str | None) -> np.ndarray:
    """Shares of character classes, lengths, and how much the text repeats itself."""
    data = (text or "").encode()
    if not data.strip():
        return np.zeros(N_STATISTICS)
    shares = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256) @ _IN_CLASS / len(data)
    words = word_hashes(data)
    n = len(words)
    _, counts = np.unique(words, return_counts=True)
    pairs = np.unique(words[1:] * np.uint64(3) + words[:-1]) if n > 1 else words
    lines = [line for line in data.split(b"\n") if line.strip()]
    return np.array(
        [
            *shares,
            np.log(len(data)),
            np.log1p(n),
            np.log(len(data) / n),
            len(counts) / n,
            len(counts) / np.sqrt(n),
            counts.max() / n,
            len(pairs) / max(n - 1, 1),
            (words[1:] == words[:-1]).mean() if n > 1 else 0.0,
            np.log(len(data) / len(lines)),
            len(set(lines)) / len(lines),
        ]
    )


@dataclass
class QualityModel:
    """Scaling of the statistics, the random waves, their weights, the calibration steps."""

    middle: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    values: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.middle) / self.spread, -6, 6)
        return np.hstack([np.cos(z @ self.waves + self.phases) * np.sqrt(2 / len(self.phases)), np.ones((len(x), 1))])

    def probability(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.features(x) @ self.weights, self.steps, self.values)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function closest to the labels, by pooling neighbours that fall.

    Each pool is smoothed by one row of either label, so that no score claims certainty.
    """
    pools: list[list[float]] = []
    for s, y in sorted(zip(scores.tolist(), labels.tolist())):
        pools.append([y, 1.0, s])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            y1, n1, s1 = pools.pop()
            y0, n0, s0 = pools.pop()
            pools.append([y0 + y1, n0 + n1, (s0 * n0 + s1 * n1) / (n0 + n1)])
    found = np.array(pools)
    return found[:, 2], np.maximum.accumulate((found[:, 0] + 1) / (found[:, 1] + 2))


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and `x`, the statistics of the whole text."""

    def work(texts: list[str | None]) -> list[pa.Array]:
        flat = pa.array(np.concatenate([statistics(t) for t in texts]))
        return [pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * N_STATISTICS), flat)]

    return map_texts(docs, [id_col], text_col, [T.StructField("x", T.ArrayType(T.DoubleType()))], work)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)


def _partition_sums(rows: DataFrame, parts_of) -> list[np.ndarray]:
    """Sum the arrays that `parts_of` makes from each batch, first in every partition, then of all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            if b.num_rows:
                new = parts_of(_matrix(b.column(0)), b.column(1).to_numpy())
                total = new if total is None else [a + c for a, c in zip(total, new)]
        if total is not None:
            flat = np.concatenate([np.ravel(a) for a in total])
            yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()], type=pa.binary())], ["sums"])

    return [np.frombuffer(r.sums) for r in rows.select("x", "label").mapInArrow(run, "sums binary").collect()]


def fit(labelled: DataFrame) -> QualityModel | None:
    """Learn from rows of `x` and `label` (0 or 1).  None without any row."""
    rows = cut_lineage(labelled.withColumn("_calibrates", id_hash(F.xxhash64("x"), 5) < CALIBRATION).repartition(SAMPLE_PARTS))
    learn = rows.filter("not _calibrates")
    sums = _partition_sums(learn, lambda x, y: [np.array([len(x)]), x.sum(axis=0), (x**2).sum(axis=0)])
    if not sums:
        return None
    sums = np.sum(sums, axis=0)
    middle = sums[1 : 1 + N_STATISTICS] / sums[0]
    spread = np.sqrt(np.maximum(sums[1 + N_STATISTICS :] / sums[0] - middle**2, 1e-6))
    draw = np.random.default_rng(11)
    # A kernel as wide as the typical distance between two standardised rows.
    waves = draw.normal(size=(N_STATISTICS, WAVES)) / np.sqrt(N_STATISTICS)
    model = QualityModel(middle, spread, waves, draw.uniform(0, 2 * np.pi, WAVES), np.zeros(WAVES + 1), np.zeros(1), np.zeros(1))

    def equations(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        f = model.features(x)
        return [f.T @ f, f.T @ y]

    total = np.sum(_partition_sums(learn, equations), axis=0)
    gram, target = total[: (WAVES + 1) ** 2].reshape(WAVES + 1, -1), total[(WAVES + 1) ** 2 :]
    model.weights = np.linalg.solve(gram + RIDGE * sums[0] / WAVES * np.eye(WAVES + 1), target)
    kept = rows.filter("_calibrates").select("x", "label").collect() or learn.select("x", "label").collect()
    scores = model.features(np.array([r.x for r in kept])) @ model.weights
    model.steps, model.values = isotonic(scores, np.array([r.label for r in kept], dtype=float))
    return model


def score_quality(statistics_of: DataFrame, model: QualityModel | None, id_col: str = "doc_id") -> DataFrame:
    """id and `score`, the chance of good quality, for rows of `document_statistics`.

    Empty and null texts are scored like any other.  Without a model every score is 0.5.
    """
    key = statistics_of.schema[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _matrix(b.column(1))
            score = model.probability(x) if model else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(score)], [key.name, "score"])

    return statistics_of.select(id_col, "x").mapInArrow(run, T.StructType([key, T.StructField("score", T.DoubleType())]))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from labels of those not held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter("quality is not null")
    usable = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").cast("double").alias("label"))
    described = cut_lineage(document_statistics(documents(spark, sf_dir)))
    model = fit(described.join(bounded_sample(usable, "doc_id", SAMPLE_DOCS), "doc_id"))
    return score_quality(described, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
