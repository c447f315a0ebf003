"""The five analysis questions and their variants.

1. Aggravated assaults by victim age band (de-duplicated, and every row).
2. Top three divisions per occurrence year by closed-case share (DataFrame,
   SQL with rounding, and from the merged columnar copy).
3. Income and crimes per capita by community.
4. Victim descent in the richest and poorest communities.
5. Report count and mean distance to the division's own station
   (`plans.stations.station_distance_by_area`).
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.parsing import age_band, parse_int
from beatline.operators.containment import points_in_regions, region_cells
from beatline.operators.ranking import top_and_bottom, top_n_per_group
from beatline.operators.storage import stored_table
from beatline.plans.divisions import closure_rates
from beatline.plans.geography import CELLS_PER_DEGREE, region_boundary, stored_community_cells, zip_block_pairs
from beatline.sources.blocks import block_features, city_blocks
from beatline.sources.dimensions import descent_labels, label_descent
from beatline.sources.incidents import (
    clean_reports,
    located,
    read_release,
    read_releases,
)

ASSAULT_PHRASE = "AGGRAVATED ASSAULT"

# Ranking with shares rounded before ranking, over the raw releases registered
# as views; the unknown-year group is kept.
CLOSURE_TOP3_ROUNDED_SQL = (Path(__file__).with_name("closure_top3_rounded.sql")).read_text()


def _age_bands(rows: DataFrame, phrase: str) -> DataFrame:
    hits = rows.filter(F.col("crm_cd_desc").contains(phrase))
    return (
        hits.groupBy(age_band(parse_int("vict_age")).alias("age_band"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("age_band").asc())
    )


def age_band_counts(spark: SparkSession, sf_dir: str, phrase: str = ASSAULT_PHRASE) -> DataFrame:
    """Aggravated assaults by victim age band over both releases, identical rows once.

    Header rows never contain the phrase, so the de-duplicated union without
    them gives the same rows.
    """
    return _age_bands(clean_reports(spark, sf_dir), phrase)


def age_band_counts_all_rows(spark: SparkSession, sf_dir: str, phrase: str = ASSAULT_PHRASE) -> DataFrame:
    """The same banding with every row counted, repeats included (no shuffle of rows)."""
    return _age_bands(read_releases(spark, sf_dir), phrase)


def closure_top3(reports: DataFrame, n: int = 3) -> DataFrame:
    """Per occurrence year, the n divisions with the highest closed share."""
    order = [F.col("closed_pct").desc(), F.col("area_name").asc()]
    top = top_n_per_group(closure_rates(reports), ["year"], order, n)
    return top.select("year", "area_name", "closed_pct", F.col("rank").cast("int")).orderBy("year", "rank")


def closure_top3_by_year(spark: SparkSession, sf_dir: str, n: int = 3) -> DataFrame:
    """The n divisions with the highest closed share in each occurrence year.

    Header rows have no valid year, so they drop out either way.
    """
    return closure_top3(clean_reports(spark, sf_dir), n)


def closure_top3_by_year_rounded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The yearly top three as SQL over the releases registered as views.

    Shares are rounded to two decimals before ranking and the NULL year
    is kept as a group of its own.
    """
    for tag in ("2010s", "2020s"):
        read_release(spark, sf_dir, tag).createOrReplaceTempView(f"incidents_{tag}")
    return spark.sql(CLOSURE_TOP3_ROUNDED_SQL)


def community_income_profile(spark: SparkSession, sf_dir: str, hint: str | None = None) -> DataFrame:
    """Population, households, mean ZIP income and income per capita per community.

    Every block row (any city) pairs with each income row of its ZIP; income
    is averaged over those pairs, unweighted.  `hint` forces a join strategy.
    """
    pairs = zip_block_pairs(spark, sf_dir, hint)
    prof = pairs.groupBy("comm").agg(
        F.sum("pop_2010").alias("population"),
        F.sum("housing10").alias("households"),
        F.avg("income").alias("avg_income"),
    )
    return prof.withColumn(
        "income_per_capita",
        F.when(F.col("population") > 0, F.col("households") * F.col("avg_income") / F.col("population")),
    )


def income_tiers(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """The k communities with the highest and the k with the lowest income per capita."""
    prof = community_income_profile(spark, sf_dir).filter(F.col("comm").isNotNull())
    tiers = top_and_bottom(prof, "income_per_capita", k, "comm")
    return tiers.select("tier", F.col("position").cast("int"), "comm", "income_per_capita")


def _year_text_points(spark: SparkSession, sf_dir: str, year: int) -> DataFrame:
    """Older-release rows whose occurrence text names `year`, with their point."""
    rows = read_release(spark, sf_dir, "2010s").filter(F.col("date_occ").contains(str(year)))
    return located(rows)


def community_incident_counts(spark: SparkSession, sf_dir: str, year: int = 2010) -> DataFrame:
    """Older-release reports of one year strictly inside each community of the main city."""
    cells = stored_community_cells(spark, sf_dir)
    pts = _year_text_points(spark, sf_dir, year).select("px", "py")
    return points_in_regions(pts, cells, ["comm"]).groupBy("comm").agg(F.count(F.lit(1)).alias("n_cases"))


def community_crime_profile(spark: SparkSession, sf_dir: str, year: int = 2010) -> DataFrame:
    """Income per capita beside reports per resident, richest communities first."""
    prof = community_income_profile(spark, sf_dir)
    cases = community_incident_counts(spark, sf_dir, year)
    joined = prof.join(cases, "comm", "inner")
    return joined.select(
        "comm",
        "population",
        "income_per_capita",
        "n_cases",
        F.when(F.col("population") > 0, F.col("n_cases") / F.col("population")).alias("crimes_per_capita"),
    ).orderBy(F.col("income_per_capita").desc_nulls_last(), F.col("comm").asc())


def descent_by_income_tier(spark: SparkSession, sf_dir: str, k: int = 3, year: int = 2015) -> DataFrame:
    """Victim descent counts inside the regions of the richest and poorest communities."""
    def build() -> DataFrame:
        tiers = income_tiers(spark, sf_dir, k).select("tier", "comm")
        members = city_blocks(block_features(spark, sf_dir)).join(tiers, "comm")
        boundary = region_boundary(members, ["tier"])
        return region_cells(boundary, ["tier"], CELLS_PER_DEGREE)

    inputs = [f"{sf_dir}/census_blocks.parquet", f"{sf_dir}/zip_income.parquet"]
    cells = stored_table(spark, "income_tier_cells", inputs, build, params=f"{CELLS_PER_DEGREE}/{k}")
    pts = (
        _year_text_points(spark, sf_dir, year)
        .filter(F.col("vict_descent").isNotNull())
        .select("px", "py", "vict_descent")
    )
    per_code = points_in_regions(pts, cells, ["tier"]).groupBy("tier", "vict_descent").agg(
        F.count(F.lit(1)).alias("_n")
    )
    labelled = label_descent(per_code, descent_labels(spark, sf_dir))
    return (
        labelled.groupBy("tier", "vict_descent_full")
        .agg(F.sum("_n").alias("n_victims"))
        .orderBy("tier", F.col("n_victims").desc(), F.col("vict_descent_full").asc_nulls_last())
    )
