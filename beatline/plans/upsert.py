"""A current-state table of reports, one row per report number, kept by upserts.

Releases are applied in order; each application merges the release into the
table by dr_no, so a report present in a newer release takes that release's
version.  The table lives in versioned Parquet folders under one base folder:

    base/state/{attempt}     the current table after an application: of each
                             report, the columns people ask for
    base/versions/{attempt}  every distinct full row of the release applied;
                             `kept` marks the one that stands for its report
    base/applied/{k}-{release}@{attempt}  an empty marker per applied release

Full rows are moved once, when their release is applied; later merges read
and write only the few columns of the current table.

A release is recorded as applied only after both folders of its attempt are
written, so a stop at any point is repaired by re-running: an unrecorded
attempt is never read, a new one is made from the last recorded version, and
a recorded release is never applied twice.  Nothing is overwritten or
removed; markers are only ever added.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.operators.storage import create_marker, fingerprint_work_dir, list_names
from beatline.sources.incidents import INCIDENT_COLUMNS, RELEASES, drop_header_rows, read_release, release_path

DETAILS = ["status_desc", "area_name", "crm_cd"]


def _markers(spark: SparkSession, base: str) -> list[tuple[str, str]]:
    """(release, attempt) of every applied release, in order."""
    out = []
    for name in list_names(spark, f"{base}/applied"):
        tag, _, attempt = name.split("-", 1)[1].partition("@")
        out.append((tag, attempt))
    return out


def applied_releases(spark: SparkSession, base: str) -> list[str]:
    """Releases applied at `base`, in the order they were applied."""
    return [tag for tag, _ in _markers(spark, base)]


def release_versions(rows: DataFrame) -> DataFrame:
    """The distinct full rows of one release, with `version` and `kept`.

    `version` is a hash that tells the rows of one report number apart; `kept` is
    true for the largest of them, a fixed choice.  Rows are shuffled once, as
    JSON text, which takes little more than half the room of 28 columns.
    """
    others = [c for c in INCIDENT_COLUMNS if c != "dr_no"]
    packed = drop_header_rows(rows).select("dr_no", F.to_json(F.array(*others)).alias("_row"))
    found = packed.repartition("dr_no").groupBy("dr_no", "_row").agg(F.xxhash64("_row").alias("version"))
    values = found.withColumn("_row", F.from_json("_row", "array<string>"))
    first = Window.partitionBy("dr_no").orderBy(F.desc("_row"))
    kept = values.withColumn("kept", F.row_number().over(first) == 1)
    return kept.select("dr_no", *[F.col("_row")[i].alias(c) for i, c in enumerate(others)], "version", "kept")


def apply_release(spark: SparkSession, base: str, tag: str, rows: DataFrame) -> bool:
    """Merge one release's rows into the table at `base`; False if already applied."""
    markers = _markers(spark, base)
    if tag in [t for t, _ in markers]:
        return False
    k = len(markers)
    attempt = uuid.uuid4().hex
    release_versions(rows).write.mode("errorifexists").parquet(f"{base}/versions/{attempt}")
    incoming = spark.read.parquet(f"{base}/versions/{attempt}").select(
        "dr_no",
        F.when(F.col("kept"), F.struct(F.lit(k).alias("k"), F.lit(tag).alias("release"), *DETAILS)).alias("current"),
        F.array("version").alias("versions"),
    )
    if k:
        incoming = spark.read.parquet(f"{base}/state/{markers[-1][1]}").unionByName(incoming)
    # The newest release has the largest k, so its version is the current one.
    state = incoming.repartition("dr_no").groupBy("dr_no").agg(
        F.max("current").alias("current"), F.array_distinct(F.flatten(F.collect_list("versions"))).alias("versions")
    )
    state.write.mode("errorifexists").parquet(f"{base}/state/{attempt}")
    create_marker(spark, f"{base}/applied/{k + 1:04d}-{tag}@{attempt}")
    return True


def current_reports(spark: SparkSession, base: str) -> DataFrame:
    """The current table: one row per dr_no with the kept version and its version count."""
    markers = _markers(spark, base)
    if not markers:
        raise FileNotFoundError(f"no release applied at {base}")
    state = spark.read.parquet(f"{base}/state/{markers[-1][1]}").filter(F.col("dr_no").isNotNull())
    n_versions = F.size("versions").cast("bigint").alias("n_versions")
    return state.select("dr_no", "current.release", n_versions, *[f"current.{c}" for c in DETAILS])


def current_report_upsert(spark: SparkSession, sf_dir: str, base: str | None = None) -> DataFrame:
    """Apply the older then the newer release as upserts and return the current table."""
    base = base or fingerprint_work_dir(spark, "current_report_upsert", [release_path(sf_dir, t) for t in RELEASES])
    for tag in RELEASES:
        apply_release(spark, base, tag, read_release(spark, sf_dir, tag))
    return current_reports(spark, base)
