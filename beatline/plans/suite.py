"""Run the five analysis questions on one snapshot and keep each result table.

Each result is written to its own Parquet folder under a base folder, one
attempt folder per run of a question.  A question with a finished attempt
(Spark's `_SUCCESS` marker) is not run again, so a suite stopped part way
resumes with the questions still missing; an unfinished attempt is never
read and never overwritten.
"""

from __future__ import annotations

import uuid

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.operators.storage import fingerprint_work_dir, has_success_marker, list_names
from beatline.plans.questions import (
    age_band_counts,
    closure_top3_by_year,
    community_crime_profile,
    descent_by_income_tier,
)
from beatline.plans.stations import station_distance_by_area

# The tables one snapshot of the suite reads.
SNAPSHOT_TABLES = ["incidents_2010s", "incidents_2020s", "census_blocks", "zip_income", "police_stations", "descent_codes"]

QUESTIONS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "q1_age_bands": age_band_counts,
    "q2_closure_top3": closure_top3_by_year,
    "q3_community_profile": community_crime_profile,
    "q4_descent_by_income_tier": descent_by_income_tier,
    "q5_station_distance": station_distance_by_area,
}


def finished_attempt(spark: SparkSession, base: str, name: str) -> str | None:
    """Folder of a finished result of question `name` under `base`, if any."""
    for attempt in list_names(spark, f"{base}/{name}"):
        if has_success_marker(spark, f"{base}/{name}/{attempt}"):
            return f"{base}/{name}/{attempt}"
    return None


def run_suite(spark: SparkSession, sf_dir: str, base: str) -> list[str]:
    """Write every question not yet complete under `base`; returns those run now."""
    ran = []
    for name, question in QUESTIONS.items():
        if finished_attempt(spark, base, name):
            continue
        target = f"{base}/{name}/attempt-{uuid.uuid4().hex}"
        question(spark, sf_dir).write.mode("errorifexists").parquet(target)
        ran.append(name)
    return ran


def question_suite_run(spark: SparkSession, sf_dir: str, base: str | None = None) -> DataFrame:
    """Run (or resume) the suite and list each question's table with its row count."""
    inputs = [f"{sf_dir}/{name}.parquet" for name in SNAPSHOT_TABLES]
    base = base or fingerprint_work_dir(spark, "question_suite_run", inputs)
    run_suite(spark, sf_dir, base)
    paths = {name: finished_attempt(spark, base, name) for name in QUESTIONS}
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("question"), F.lit(path).alias("path"), "n_rows"
        )
        for name, path in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
