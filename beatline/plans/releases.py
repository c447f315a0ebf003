"""Release handling: typed loads, audits of repeats and versions, the merged copy.

The two incident releases overlap and repeat rows.  These jobs account for
every row: what is a header line, what repeats, which report numbers carry
several differing versions, and they write the de-duplicated merged copy
that later jobs can read instead of the raw exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.parsing import parse_stamp
from beatline.operators.storage import has_success_marker, source_work_dir
from beatline.plans.questions import closure_top3
from beatline.sources.dimensions import zip_incomes
from beatline.sources.incidents import (
    INCIDENT_COLUMNS,
    all_report_rows,
    clean_rows,
    distinct_rows,
    distinct_rows_path,
    drop_header_rows,
    is_header_row,
    read_release,
    read_releases,
    typed_columns,
    with_point,
)


def split_typed_load(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed rows, quarantined header rows, per-release row counts).

    Each release is checked against the declared 28-column text schema and
    fails on a mismatch.  Counts: n_read, n_kept and n_quarantined per release.
    """
    tagged = read_releases(spark, sf_dir, tagged=True).withColumn("_header", is_header_row())
    typed = tagged.filter(~F.col("_header")).select(
        F.col("dr_no"), F.col("release"), *typed_columns(with_id=False)
    )
    quarantine = tagged.filter(F.col("_header")).select("release", *INCIDENT_COLUMNS)
    counts = tagged.groupBy("release").agg(
        F.count(F.lit(1)).alias("n_read"),
        F.count_if(~F.col("_header")).alias("n_kept"),
        F.count_if(F.col("_header")).alias("n_quarantined"),
    )
    return typed, quarantine, counts


def incident_typed_load(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both releases typed into one table; header rows are written to a
    quarantine table and the per-release counts beside it."""
    typed, quarantine, counts = split_typed_load(spark, sf_dir)
    base = out_dir or source_work_dir(spark, "incident_typed_load", sf_dir)
    quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
    counts.write.mode("overwrite").parquet(f"{base}/counts")
    return typed


def located_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per release and division: rows with a usable point and rows without."""
    rows = with_point(all_report_rows(spark, sf_dir))
    ok = F.col("px").isNotNull() & F.col("py").isNotNull()
    return rows.groupBy("release", "area_name").agg(
        F.count_if(ok).alias("n_located"), F.count_if(~ok).alias("n_dropped")
    )


def offence_text_match_counts(spark: SparkSession, sf_dir: str, phrase: str = "AGGRAVATED ASSAULT") -> DataFrame:
    """Rows whose offence description contains `phrase`, per release and offence."""
    rows = read_releases(spark, sf_dir, tagged=True).filter(F.col("crm_cd_desc").contains(phrase))
    return rows.groupBy("release", "crm_cd", "crm_cd_desc").agg(F.count(F.lit(1)).alias("n"))


def year_text_counts(spark: SparkSession, sf_dir: str, year: int = 2015) -> DataFrame:
    """Older-release rows per division whose occurrence text names `year`."""
    rows = read_release(spark, sf_dir, "2010s").filter(F.col("date_occ").contains(str(year)))
    return rows.groupBy("area_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(parse_stamp("date_occ").isNotNull()).alias("n_parseable")
    )


def release_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row counts of each release, of both, of distinct rows, headers and overlap."""
    p = distinct_rows(spark, sf_dir)
    totals = p.agg(
        F.sum("n_2010s").alias("rows_2010s"),
        F.sum("n_2020s").alias("rows_2020s"),
        F.sum(F.col("n_2010s") + F.col("n_2020s")).alias("rows_all"),
        F.coalesce(F.sum(F.when(F.col("header"), F.col("n_2010s") + F.col("n_2020s"))), F.lit(0)).alias(
            "header_rows"
        ),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.when(~F.col("header"), F.col("dr_no"))).alias("distinct_reports"),
        F.count_if((F.col("n_2010s") > 0) & (F.col("n_2020s") > 0)).alias("in_both"),
    )
    cols = ["rows_2010s", "rows_2020s", "rows_all", "header_rows", "distinct_rows", "distinct_reports", "in_both"]
    totals = totals.select(*[F.col(c).cast("bigint") for c in cols])
    return totals.unpivot([], cols, "measure", "n")


def report_version_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report numbers with at least two differing versions (distinct full rows)."""
    p = distinct_rows(spark, sf_dir).filter(~F.col("header"))
    per_report = p.groupBy("dr_no").agg(
        F.sum(F.col("n_2010s") + F.col("n_2020s")).alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.count_distinct("status_desc").alias("n_status"),
        ((F.max("n_2010s") > 0) & (F.max("n_2020s") > 0)).alias("in_both"),
    )
    return per_report.filter(F.col("n_versions") >= 2).select(
        "dr_no", F.col("n_rows").cast("bigint"), "n_versions", "n_status", "in_both"
    )


def release_overlap_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per report year, older-release rows that reappear identically in the newer one."""
    p = distinct_rows(spark, sf_dir).filter((F.col("n_2010s") > 0) & ~F.col("header"))
    newer_ids = read_release(spark, sf_dir, "2020s").select("dr_no").distinct().withColumn("_in_newer", F.lit(True))
    joined = p.join(newer_ids, "dr_no", "left")
    return joined.groupBy(F.year(parse_stamp("date_rptd")).alias("report_year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("n_2020s") > 0).alias("n_in_newer"),
        F.count_if(F.col("_in_newer").isNotNull()).alias("n_same_report"),
    )


def zip_income_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ZIP income list with incomes as numbers and a readability flag."""
    return zip_incomes(spark, sf_dir)


def read_merged_copy(spark: SparkSession, copy_dir: str) -> DataFrame:
    """The clean reports of a merged copy, by folder; refuses one whose write did not finish."""
    if not has_success_marker(spark, copy_dir):
        raise FileNotFoundError(f"no complete merged copy at {copy_dir}")
    return clean_rows(spark.read.parquet(copy_dir))


def incident_release_merge(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge both releases into one de-duplicated columnar copy and read it back.

    The copy is the stored table that other jobs read.  Unchanged inputs keep
    it, so results handed out earlier stay readable.
    """
    return read_merged_copy(spark, distinct_rows_path(spark, sf_dir, out_dir)).select(*INCIDENT_COLUMNS)


def closure_top3_from_copy(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """The yearly top-three closure ranking computed from the merged copy."""
    return closure_top3(read_merged_copy(spark, distinct_rows_path(spark, sf_dir, out_dir)))


__all__ = [
    "split_typed_load",
    "incident_typed_load",
    "located_incidents",
    "offence_text_match_counts",
    "year_text_counts",
    "release_row_counts",
    "report_version_audit",
    "release_overlap_by_year",
    "zip_income_clean",
    "read_merged_copy",
    "incident_release_merge",
    "closure_top3_from_copy",
    "drop_header_rows",
]
