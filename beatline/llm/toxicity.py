"""Severity of toxic language by cumulative-link ordinal regression.

Severity grades are ordered, so one set of feature weights serves all of them:
a text's features give one number, and ascending thresholds cut that number
line into grades.  Features are sparse: which words, and which beginnings of
words, a text holds.  Only those that tell toxic from clean texts in the sample
get a weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.llm.text import beginning_hashes, bounded_sample, documents, held_out, map_texts, plain_bytes, ragged
from beatline.operators.storage import cut_lineage

# Labelled documents that the model learns from, and features that get a weight.
SAMPLE_DOCS = 12_000
FEATURES = 4_096
# Bytes of a word's beginning; inflected and joined forms share it.
BEGINNINGS = (4, 5, 7)
GRADES = 3


def features(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the words and word beginnings of a text."""
    rows = beginning_hashes(plain_bytes(text or ""), BEGINNINGS)
    rows += np.arange(len(rows), dtype=np.uint64)[:, None]
    return np.unique(rows).view(np.int64)


@dataclass
class SeverityModel:
    """Known features, their weights, and the ascending thresholds between grades."""

    known: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, found: np.ndarray) -> np.ndarray:
        """The chance of each grade from 1 up, or a higher one."""
        place = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        total = self.weights[place[self.known[place] == found]].sum()
        return 1 / (1 + np.exp(np.clip(self.thresholds - total, -50, 50)))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, known: np.ndarray, steps: int = 300, decay: float = 1e-3) -> SeverityModel:
    """Maximise the likelihood of the grades.  `rows` hold places in `known`."""
    top = int(grades.max())
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.concatenate(rows).astype(np.int64)
    weights, first, gaps = np.zeros(len(known)), 1.0, np.zeros(top - 1)
    squares = [np.full(len(known), 1e-8), 1e-8, np.full(top - 1, 1e-8)]
    for _ in range(steps):
        total = np.bincount(row, weights[column], len(rows))
        # Gaps are exponents, so the thresholds stay in order.
        thresholds = first + np.append(0, np.cumsum(np.exp(gaps)))
        below = 1 / (1 + np.exp(np.clip(total[:, None] - thresholds, -50, 50)))
        bounds = np.hstack([np.zeros((len(rows), 1)), below, np.ones((len(rows), 1))])
        here = np.arange(len(rows))
        low, high = bounds[here, grades], bounds[here, grades + 1]
        chance = np.maximum(high - low, 1e-12)
        up = high * (1 - high) / chance
        down = low * (1 - low) / chance
        slope_total = (down - up) / len(rows)
        slope_threshold = np.array([(up[grades == k].sum() - down[grades == k + 1].sum()) / len(rows) for k in range(top)])
        moves = [
            np.bincount(column, slope_total[row], len(known)) - decay / len(rows) * weights,
            slope_threshold.sum(),
            np.cumsum(slope_threshold[::-1])[::-1][1:] * np.exp(gaps),
        ]
        squares = [s + m**2 for s, m in zip(squares, moves)]
        weights = weights + 0.3 * moves[0] / np.sqrt(squares[0])
        first = first + 0.3 * moves[1] / np.sqrt(squares[1])
        gaps = gaps + 0.3 * moves[2] / np.sqrt(squares[2])
    return SeverityModel(known, weights, first + np.append(0, np.cumsum(np.exp(gaps))))


def telling_features(rows: DataFrame, most: int = FEATURES) -> list[tuple[int, float]]:
    """The features whose share among toxic texts differs most surely from that
    among clean ones, with the difference in standard errors.  rows: found, toxic."""
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n1, n0 = sizes.get(1, 0), sizes.get(0, 0)
    if not n1 or not n0:
        return []
    counts = rows.select("toxic", F.explode("found").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")
    )
    share = (F.col("a") + F.col("b")) / (n1 + n0)
    surety = (F.col("a") / n1 - F.col("b") / n0) / F.sqrt(share * (1 - share) * (1 / n1 + 1 / n0) + 1e-12)
    ranked = counts.filter((F.col("a") + F.col("b") >= 3) & (share < 1)).select("feature", surety.alias("surety"))
    return [(r.feature, r.surety) for r in ranked.orderBy(F.desc(F.abs("surety")), "feature").limit(most).collect()]


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> SeverityModel | None:
    """Learn severity from labels that only say toxic or not.

    labels: the id column and `toxic` (0 or 1), of which at most SAMPLE_DOCS are
    used.  The toxic texts are graded 1 to GRADES by how many telling features
    they hold, in equal parts.  None when either label is missing.
    """
    sample = docs.select(id_col, text_col).join(bounded_sample(labels, id_col, SAMPLE_DOCS), id_col)

    def work(texts: list[str | None]) -> list[pa.Array]:
        return [ragged([features(t) for t in texts], pa.int64())]

    rows = cut_lineage(map_texts(sample, ["toxic"], text_col, [T.StructField("found", T.ArrayType(T.LongType()))], work))
    telling = sorted(telling_features(rows))
    if not telling:
        return None
    known, surety = np.array([f for f, _ in telling]), np.array([s for _, s in telling])

    def placed(batches):
        for b in batches:
            places = [np.flatnonzero(np.isin(known, r.values.to_numpy())) for r in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), ragged(places, pa.int32())], ["toxic", "places"])

    small = rows.select(F.col("toxic").cast("int"), "found").mapInArrow(placed, "toxic int, places array<int>").collect()
    places = [np.array(r.places, dtype=np.int64) for r in small]
    toxic = np.array([r.toxic for r in small])
    hits = np.array([(surety[p] > 4).sum() for p in places])
    cuts = np.quantile(hits[toxic == 1], [k / GRADES for k in range(1, GRADES)])
    grades = np.where(toxic == 1, 1 + np.searchsorted(cuts, hits), 0)
    return fit_ordinal(places, grades, known)


def severity(docs: DataFrame, model: SeverityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Grade every whole text.

    Output: id, expected_severity (0 to the highest grade), grade (the most
    likely one), toxic_pred (grade 1 or higher is likelier than not).  A null or
    empty text, or a missing model, gives 0, 0 and false.
    """

    def work(texts: list[str | None]) -> list[pa.Array]:
        expected, grades, toxic = [], [], []
        for t in texts:
            found = features(t)
            chances = model.at_least(found) if model and len(found) else np.zeros(1)
            each = -np.diff(np.concatenate([[1.0], chances, [0.0]]))
            expected.append(float(chances.sum()))
            grades.append(int(each.argmax()))
            toxic.append(bool(chances[0] >= 0.5))
        return [pa.array(expected), pa.array(grades, type=pa.int32()), pa.array(toxic)]

    fields = [
        T.StructField("expected_severity", T.DoubleType()),
        T.StructField("grade", T.IntegerType()),
        T.StructField("toxic_pred", T.BooleanType()),
    ]
    return map_texts(docs, [id_col], text_col, fields, work)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Severity of every document, learned from labels of those not held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter("toxic is not null")
    usable = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    docs = documents(spark, sf_dir)
    return severity(docs, train(docs, usable))
