"""Division-level reporting over the de-duplicated union of both releases.

Every job starts from `clean_reports` (both releases, header rows dropped,
identical rows once) and aggregates with partial (map-side) aggregation
before any shuffle, so a division holding a large share of all reports
costs one combined row per task, not a hot reducer.  Windows and rankings
run on the aggregates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.functions.parsing import (
    age_band,
    is_closed,
    method_codes,
    normalize_address,
    occurrence_hour,
    parse_int,
    parse_stamp,
)
from beatline.operators.ranking import rank_within, top_k, top_n_per_group
from beatline.sources.dimensions import descent_labels, label_descent
from beatline.sources.incidents import clean_reports


def _occ_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("occurred"))


def incidents_by_area_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reports per division and occurrence year; an unreadable date is a NULL-year group."""
    return _occ_year(clean_reports(spark, sf_dir)).groupBy("area_name", "year").agg(F.count(F.lit(1)).alias("n"))


def closure_rates(reports: DataFrame) -> DataFrame:
    """Closed and total counts per (year, area_name) in one pass, rows without a year left out."""
    return (
        _occ_year(reports)
        .filter(F.col("year").isNotNull())
        .groupBy("year", "area_name")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(is_closed("status_desc")).alias("closed"))
        .withColumn("closed_pct", F.col("closed") * 100.0 / F.col("total"))
    )


def closure_rate_by_area_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Closed share of cases for every division and occurrence year."""
    return closure_rates(clean_reports(spark, sf_dir)).select("year", "area_name", "total", "closed", "closed_pct")


def closure_rank_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every division ranked within its year by closed share (ties by name)."""
    rates = closure_rates(clean_reports(spark, sf_dir))
    ranked = rank_within(rates, ["year"], [F.col("closed_pct").desc(), F.col("area_name").asc()])
    return ranked.select("year", "area_name", "closed_pct", F.col("rank").cast("int"))


def top_divisions_by_volume(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The k divisions with the most reports, position 1 the largest."""
    counts = clean_reports(spark, sf_dir).groupBy("area_name").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k(counts, [F.col("n").desc(), F.col("area_name").asc()], k)
    return ranked.select("area_name", "n", F.col("position").cast("int"))


def descent_label_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Victims per descent label; codes without a label form one NULL group.

    Codes are counted first and labelled afterwards, so the lookup joins a
    few dozen aggregated rows instead of every report.
    """
    per_code = (
        clean_reports(spark, sf_dir)
        .filter(F.col("vict_descent").isNotNull())
        .groupBy("vict_descent")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    labelled = label_descent(per_code, descent_labels(spark, sf_dir))
    return (
        labelled.groupBy("vict_descent_full")
        .agg(F.sum("n").alias("n_victims"))
        .orderBy(F.col("n_victims").desc(), F.col("vict_descent_full").asc_nulls_last())
    )


def closure_gap_by_descent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Closed cases per victim descent label against what offence and division lead one to expect.

    A report is expected to be closed as often as all those of its offence and
    division.  A closure_ratio below 1 means that fewer were closed.  Codes without
    a label form one NULL group.  Shares are taken from counts per offence, division
    and code, never from single reports.
    """
    counts = (
        clean_reports(spark, sf_dir)
        .filter(F.col("vict_descent").isNotNull())
        .groupBy("crm_cd", "area", "vict_descent")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_closed("status_desc")).alias("n_closed"))
    )
    alike = Window.partitionBy("crm_cd", "area")
    expected = F.col("n") * F.sum("n_closed").over(alike) / F.sum("n").over(alike)
    per_code = counts.withColumn("expected", expected).groupBy("vict_descent").agg(
        *[F.sum(c).alias(c) for c in ("n", "n_closed", "expected")]
    )
    labelled = label_descent(per_code, descent_labels(spark, sf_dir)).groupBy("vict_descent_full").agg(
        F.sum("n").alias("n"), F.sum("n_closed").alias("n_closed"), F.sum("expected").alias("expected_closed")
    )
    ratio = F.when(F.col("expected_closed") != 0, F.col("n_closed") / F.col("expected_closed"))
    return labelled.withColumn("closure_ratio", ratio)


def top_offences_per_division(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    """The n most frequent offence codes of each division with their share."""
    counts = clean_reports(spark, sf_dir).groupBy("area_name", "crm_cd").agg(F.count(F.lit(1)).alias("n"))
    with_total = counts.withColumn("_total", F.sum("n").over(Window.partitionBy("area_name")))
    top = top_n_per_group(with_total, ["area_name"], [F.col("n").desc(), F.col("crm_cd").asc()], n)
    return top.select(
        "area_name", F.col("rank").cast("int"), "crm_cd", "n", (F.col("n") / F.col("_total")).alias("share")
    )


def monthly_incidents_by_division(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly report and closed counts per division, empty months filled with 0.

    The month calendar of each division is generated from its first and last
    month (a few hundred rows per division) and left-joined to the counts.
    """
    reports = clean_reports(spark, sf_dir).filter("occurred is not null")
    monthly = reports.groupBy("area_name", F.trunc(F.to_date("occurred"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_closed("status_desc")).alias("n_closed")
    )
    span = monthly.groupBy("area_name").agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    calendar = span.select(
        "area_name", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return calendar.join(monthly, ["area_name", "month"], "left").select(
        "area_name",
        "month",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("n_closed", F.lit(0)).cast("bigint").alias("n_closed"),
    )


def hour_of_day_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reports per offence class and hour of occurrence (NULL hour for bad times)."""
    return (
        clean_reports(spark, sf_dir)
        .groupBy("part_1_2", occurrence_hour("time_occ").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def report_delay_by_division(spark: SparkSession, sf_dir: str, late_days: int = 365) -> DataFrame:
    """Days from occurrence to report per division and report year."""
    r = clean_reports(spark, sf_dir).select(
        "area_name",
        F.to_date(parse_stamp("date_rptd")).alias("_rptd"),
        F.to_date("occurred").alias("_occ"),
    )
    r = r.filter(F.col("_rptd").isNotNull() & F.col("_occ").isNotNull()).withColumn(
        "delay_days", F.datediff("_rptd", "_occ")
    )
    return r.groupBy("area_name", F.year("_rptd").alias("report_year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("delay_days").alias("mean_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
        F.count_if(F.col("delay_days") > late_days).alias("n_late"),
    )


def year_over_year_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report count per division and year beside the previous year's count."""
    counts = (
        _occ_year(clean_reports(spark, sf_dir))
        .filter(F.col("year").isNotNull())
        .groupBy("area_name", "year")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    prev = counts.select("area_name", (F.col("year") + 1).alias("year"), F.col("n").alias("prev_n"))
    joined = counts.join(prev, ["area_name", "year"], "left").withColumn(
        "prev_n", F.coalesce("prev_n", F.lit(0)).cast("bigint")
    )
    return joined.select(
        "area_name",
        "year",
        "n",
        "prev_n",
        F.when(F.col("prev_n") > 0, (F.col("n") - F.col("prev_n")) * 100.0 / F.col("prev_n")).alias("change_pct"),
    )


def rolling_28_day_counts(spark: SparkSession, sf_dir: str, days: int = 28) -> DataFrame:
    """Reports per division and day, with the count over the trailing window of days.

    Reports are first reduced to daily counts; the range window then runs
    over at most one row per division and calendar day.
    """
    daily = (
        clean_reports(spark, sf_dir)
        .select("area_name", F.to_date("occurred").alias("day"))
        .filter(F.col("day").isNotNull())
        .groupBy("area_name", "day")
        .agg(F.count(F.lit(1)).alias("n_day"))
    )
    w = Window.partitionBy("area_name").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("n_28d", F.sum("n_day").over(w))


def weapon_share_by_offence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of reports with a weapon per offence, and the most common weapon."""
    r = clean_reports(spark, sf_dir)
    per_weapon = r.filter(F.col("weapon_used_cd").isNotNull()).groupBy("crm_cd", "weapon_used_cd").agg(
        F.count(F.lit(1)).alias("_wn")
    )
    top = (
        top_n_per_group(per_weapon, ["crm_cd"], [F.col("_wn").desc(), F.col("weapon_used_cd").asc()], 1)
        .select("crm_cd", F.col("weapon_used_cd").alias("top_weapon_cd"), F.col("_wn").alias("top_weapon_n"))
    )
    totals = r.groupBy("crm_cd").agg(
        F.count(F.lit(1)).alias("n"), F.count("weapon_used_cd").alias("n_weapon")
    )
    return totals.join(top, "crm_cd", "left").select(
        "crm_cd",
        "n",
        "n_weapon",
        (F.col("n_weapon") * 100.0 / F.col("n")).alias("weapon_pct"),
        "top_weapon_cd",
        "top_weapon_n",
    )


def premise_offence_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report and closed counts for every premise and offence class pair."""
    return clean_reports(spark, sf_dir).groupBy("premis_cd", "part_1_2").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_closed("status_desc")).alias("n_closed")
    )


def method_code_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mentions of each method code, and reports naming it, per offence class.

    Each report's code list is reduced to (code, mentions) pairs inside the
    row before exploding, so one row per distinct code of a report reaches
    the aggregate.
    """
    r = clean_reports(spark, sf_dir).select("part_1_2", method_codes("mocodes").alias("_codes"))
    per_row = r.select(
        "part_1_2",
        F.explode(
            F.transform(
                F.array_distinct("_codes"),
                lambda c: F.struct(
                    c.alias("mocode"), F.size(F.filter(F.col("_codes"), lambda x: x == c)).alias("k")
                ),
            )
        ).alias("m"),
    )
    return per_row.groupBy("part_1_2", F.col("m.mocode").alias("mocode")).agg(
        F.sum("m.k").cast("bigint").alias("n_mentions"), F.count(F.lit(1)).alias("n_reports")
    )


def victim_age_sex_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Victims by offence class, age band and sex."""
    return (
        clean_reports(spark, sf_dir)
        .groupBy("part_1_2", age_band(parse_int("vict_age")).alias("age_band"), "vict_sex")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def repeat_location_hotspots(spark: SparkSession, sf_dir: str, n: int = 10) -> DataFrame:
    """The n addresses with most reports in each division, with the first occurrence."""
    r = clean_reports(spark, sf_dir).select(
        "area_name", normalize_address("location").alias("address"), F.to_date("occurred").alias("_d")
    )
    counts = r.groupBy("area_name", "address").agg(F.count(F.lit(1)).alias("n"), F.min("_d").alias("first_occ"))
    top = top_n_per_group(counts, ["area_name"], [F.col("n").desc(), F.col("address").asc()], n)
    return top.select("area_name", F.col("rank").cast("int"), "address", "n", "first_occ")


def weekday_closure_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reports and closed share per offence class and weekday (1 Monday .. 7 Sunday)."""
    r = clean_reports(spark, sf_dir).filter("occurred is not null")
    weekday = ((F.dayofweek("occurred") + 5) % 7 + 1).cast("int")
    return (
        r.groupBy("part_1_2", weekday.alias("weekday"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_closed("status_desc")).alias("closed"))
        .withColumn("closed_pct", F.col("closed") * 100.0 / F.col("n"))
    )


def cross_street_intersections(spark: SparkSession, sf_dir: str, n: int = 10) -> DataFrame:
    """The n street intersections with most reports in each division.

    A report names an intersection when its cross street is present; the
    intersection is the normalised location and cross street, ordered so that
    "A & B" and "B & A" are one place.  Output per division and rank:
    intersection, n (reports) and years (distinct occurrence years seen).
    """
    r = clean_reports(spark, sf_dir).filter(F.col("cross_street").isNotNull())
    a, b = normalize_address("location"), normalize_address("cross_street")
    place = F.concat_ws(" & ", F.least(a, b), F.greatest(a, b))
    counts = r.groupBy("area_name", place.alias("intersection")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.year("occurred")).alias("years"),
    )
    top = top_n_per_group(counts, ["area_name"], [F.col("n").desc(), F.col("intersection").asc()], n)
    return top.select("area_name", F.col("rank").cast("int"), "intersection", "n", "years")
