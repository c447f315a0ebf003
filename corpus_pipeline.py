"""The corpus pipeline: raw documents in, token ids of clean documents out.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; `run` writes it
and reads it back as the next stage's documents, so a stopped executor costs at
most one stage.  All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm import bpe, decontamination, language_id, near_dedup, secret_scan
from beatline.llm.text import documents
from beatline.operators.storage import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters or without a clear language; fill in missing languages.

    Where no document has a language to learn from, every text with letters stays.
    """
    model = language_id.train(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # Numbered names keep the documents' columns apart from those of the prediction.
    own = {name: f"own_{i}" for i, name in enumerate(docs.columns)}
    found = language_id.identify(docs.toDF(*own.values()), model, list(own.values()), own["text"]).filter("not ambiguous")
    kept = {**{name: F.col(mine) for name, mine in own.items()}, "lang": F.coalesce(own["lang"], "lang_pred")}
    return found.select(*[column.alias(name) for name, column in kept.items()])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    copies = near_dedup.group_near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that holds a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaking = decontamination.find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaking, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the text by a mark; every document stays."""
    cleaned = secret_scan.redact_secrets(docs, secret_scan.train_tagger(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids per document, with whether they decode to the exact text."""
    encoded = bpe.encode(docs, keep=["lang", "source", "text"])
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written once and read back."""
    folder = work_dir(spark, "corpus_pipeline", uuid.uuid4().hex)
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
