"""Reports joined to what is known about their place and victim, and repaired points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.geo import haversine_km
from beatline.functions.parsing import age_band, is_closed, parse_int
from beatline.operators.containment import point_cell, strictly_inside
from beatline.operators.storage import stored_table
from beatline.plans.geography import CELLS_PER_DEGREE, stored_community_cells
from beatline.plans.questions import community_income_profile
from beatline.sources.dimensions import descent_labels, label_descent, station_points
from beatline.sources.incidents import clean_reports

WIDE_INPUTS = ["incidents_2010s", "incidents_2020s", "census_blocks", "zip_income", "police_stations", "descent_codes"]


def with_community(reports: DataFrame, cells: DataFrame) -> DataFrame:
    """Add `comm`, the community that holds a report's point (px, py), first by name; else NULL.

    Each map cell lists its communities in one row, so no report is lost or doubled.
    """
    region = F.struct("comm", "full", "edges")
    listed = cells.groupBy("cx", "cy").agg(F.array_sort(F.collect_list(region)).alias("_regions"))
    cx, cy = point_cell(F.col("px"), F.col("py"), CELLS_PER_DEGREE)
    holding = F.filter("_regions", lambda r: r["full"] | strictly_inside(r["edges"], F.col("px"), F.col("py")))
    placed = reports.withColumns({"cx": cx, "cy": cy}).join(listed, ["cx", "cy"], "left")
    return placed.withColumn("comm", F.get(holding, F.lit(0))["comm"]).drop("cx", "cy", "_regions")


def join_incident_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The table behind `incident_wide_table`, as a plan."""
    usable = F.col("px").isNotNull() & F.col("py").isNotNull()
    reports = clean_reports(spark, sf_dir).select(
        "dr_no",
        F.to_date("occurred").alias("occ_date"),
        "area_name",
        "crm_cd",
        is_closed("status_desc").alias("closed"),
        age_band(parse_int("vict_age")).alias("age_band"),
        "vict_descent",
        F.when(usable, F.col("px")).alias("px"),
        F.when(usable, F.col("py")).alias("py"),
    )
    placed = with_community(reports, stored_community_cells(spark, sf_dir, include_null=False))
    income = community_income_profile(spark, sf_dir).select("comm", "income_per_capita")
    # All stations of a division in one row, so that a second one adds no rows.
    stations = station_points(spark, sf_dir).groupBy(F.col("division").alias("_division")).agg(
        F.collect_list(F.struct("lon", "lat")).alias("_stations")
    )
    ways = F.transform("_stations", lambda s: haversine_km(F.col("px"), F.col("py"), s["lon"], s["lat"]))
    joined = label_descent(placed, descent_labels(spark, sf_dir)).join(income, "comm", "left")
    return joined.join(stations, F.upper("area_name") == F.col("_division"), "left").select(
        "dr_no",
        "occ_date",
        "area_name",
        "crm_cd",
        "closed",
        "age_band",
        "vict_descent_full",
        "comm",
        "income_per_capita",
        F.array_min(ways).alias("station_km"),
    )


def incident_wide_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every report with its community, income, station distance and victim labels, for dashboards.

    One row for each distinct report row; what a lookup does not find is NULL.
    `station_km` leads to the nearest station of the report's own division.  With
    shared storage the table is written once for these inputs and read by later jobs.
    """
    inputs = [f"{sf_dir}/{name}.parquet" for name in WIDE_INPUTS]
    return stored_table(spark, "incident_wide_table", inputs, lambda: join_incident_facts(spark, sf_dir))


def missing_point_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Points for reports without one, taken from other reports at the same address.

    Output per such report and address: dr_no, location, cross_street, and the point
    (lon, lat) that most reports have there, with their number, n_support.  Addresses
    are compared in upper case and with single spaces.  Where no report has a point,
    lon and lat are NULL and n_support is 0.
    """
    address = ["location", "cross_street"]
    tidy = [F.upper(F.trim(F.regexp_replace(c, " +", " "))).alias(c) for c in address]
    usable = F.col("px").isNotNull() & F.col("py").isNotNull()
    rows = clean_reports(spark, sf_dir).select("dr_no", *tidy, "px", "py", usable.alias("usable")).distinct()
    pointed = rows.filter("usable")
    # Most reports first, then the smaller point: the least of these wins.
    support = pointed.groupBy(*address, "px", "py").agg(F.count(F.lit(1)).alias("n"))
    best = support.groupBy(*address).agg(F.min(F.struct((-F.col("n")).alias("n"), "px", "py")).alias("best"))
    best = best.withColumnsRenamed({c: f"_{c}" for c in address})
    lost = rows.filter("not usable").select("dr_no", *address).distinct().join(pointed, "dr_no", "left_anti")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in address]
    return lost.join(best, same, "left").select(
        "dr_no",
        *address,
        F.col("best.px").alias("lon"),
        F.col("best.py").alias("lat"),
        F.coalesce(-F.col("best.n"), F.lit(0)).cast("bigint").alias("n_support"),
    )
