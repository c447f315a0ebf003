"""Sketch-based and statistical summaries that stay bounded at any data size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.functions.parsing import method_codes, normalize_address, parse_stamp
from beatline.plans.questions import community_crime_profile
from beatline.sources.incidents import all_report_rows, clean_reports


def approx_distinct_addresses(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct street addresses per division and occurrence year.

    HyperLogLog++ sketches are built per task and merged, so no address list
    is ever shuffled; repeats need no removal first.  `rsd` is the relative
    standard deviation of the estimate.
    """
    rows = all_report_rows(spark, sf_dir)
    return rows.groupBy("area_name", F.year(parse_stamp("date_occ")).alias("year")).agg(
        F.approx_count_distinct(normalize_address("location"), rsd).alias("n_addresses_est")
    )


def approx_frequent_method_codes(spark: SparkSession, sf_dir: str, share: float = 0.01) -> DataFrame:
    """Method codes named in at least `share` of all reports, with their report counts.

    Codes come from a fixed four-digit vocabulary, so per-code counting with
    map-side combining ships at most one row per code and task: exact counts
    cost no more than a frequent-items sketch here.  The total is a scalar
    subquery, evaluated once.
    """
    reports = clean_reports(spark, sf_dir)
    total = reports.agg(F.count(F.lit(1))).scalar()
    codes = reports.select(F.explode(F.array_distinct(method_codes("mocodes"))).alias("mocode"))
    counts = codes.groupBy("mocode").agg(F.count(F.lit(1)).alias("n_reports_est"))
    return counts.filter(F.col("n_reports_est") >= F.lit(share) * total)


def income_crime_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of income per capita with reports per resident.

    One row per community feeds the statistics; ranks use the mean rank for
    ties, computed with windows over that small table.
    """
    prof = community_crime_profile(spark, sf_dir).filter(
        F.col("income_per_capita").isNotNull() & F.col("crimes_per_capita").isNotNull()
    )

    ranked = prof.select("income_per_capita", "crimes_per_capita")
    # rank() gives the lowest rank of a tie; adding (ties - 1) / 2 makes it the mean rank.
    ranked = ranked.withColumn("_ri", F.rank().over(Window.orderBy("income_per_capita"))).withColumn(
        "_rc", F.rank().over(Window.orderBy("crimes_per_capita"))
    )
    ranked = ranked.withColumn(
        "_ri", F.col("_ri") + (F.count(F.lit(1)).over(Window.partitionBy("income_per_capita")) - 1) / 2.0
    ).withColumn("_rc", F.col("_rc") + (F.count(F.lit(1)).over(Window.partitionBy("crimes_per_capita")) - 1) / 2.0)
    return ranked.agg(
        F.count(F.lit(1)).alias("n_communities"),
        F.corr("income_per_capita", "crimes_per_capita").alias("pearson_r"),
        F.corr("_ri", "_rc").alias("spearman_rho"),
    ).select(
        "n_communities",
        F.when(F.isnan("pearson_r"), None).otherwise(F.col("pearson_r")).alias("pearson_r"),
        F.when(F.isnan("spearman_rho"), None).otherwise(F.col("spearman_rho")).alias("spearman_rho"),
    )
