"""Periodic reports for command staff: recent counts, status moves, and a forecast."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.functions.parsing import is_closed, parse_stamp
from beatline.operators.storage import cut_lineage
from beatline.sources.incidents import all_report_rows, clean_reports

PERIODS = ["n_28d", "n_prev_28d", "n_ytd", "n_prev_ytd"]


def report_periods(as_of: date) -> dict[str, tuple[date, date]]:
    """First and last day of each period of the report ending on `as_of`."""
    month, day = (2, 28) if (as_of.month, as_of.day) == (2, 29) else (as_of.month, as_of.day)
    recent = as_of - timedelta(days=27)
    return {
        "n_28d": (recent, as_of),
        "n_prev_28d": (recent - timedelta(days=28), recent - timedelta(days=1)),
        "n_ytd": (date(as_of.year, 1, 1), as_of),
        "n_prev_ytd": (date(as_of.year - 1, 1, 1), date(as_of.year - 1, month, day)),
    }


def _change(now: str, before: str) -> Column:
    return F.when(F.col(before) != 0, 100.0 * (F.col(now) - F.col(before)) / F.col(before))


def compstat_report(spark: SparkSession, sf_dir: str, as_of: date = date(2024, 10, 31)) -> DataFrame:
    """Reports of the last 28 days and of the year so far, each against the period before.

    One row per division and offence, one per division and one for the city, totals
    having no offence or division.  A report counts once in every row, also where its
    versions name several offences, so totals are not sums of their parts.
    """
    day = F.to_date("occurred")
    within = {name: day.between(F.lit(first), F.lit(last)) for name, (first, last) in report_periods(as_of).items()}
    rows = clean_reports(spark, sf_dir).select("dr_no", "area_name", "crm_cd", *[c.alias(n) for n, c in within.items()])
    recent = rows.filter(F.greatest(*PERIODS))
    keys = ["area_name", "crm_cd", "dr_no"]
    # Per level of the report first one row for each report number, then counts.
    once = recent.groupingSets([keys, ["area_name", "dr_no"], ["dr_no"]], *keys).agg(
        F.grouping_id().alias("level"), *[F.max(p).alias(p) for p in PERIODS]
    )
    counts = once.groupBy("level", "area_name", "crm_cd").agg(*[F.count_if(p).alias(p) for p in PERIODS])
    return counts.select(
        "area_name",
        "crm_cd",
        "n_28d",
        "n_prev_28d",
        _change("n_28d", "n_prev_28d").alias("change_28d_pct"),
        "n_ytd",
        "n_prev_ytd",
        _change("n_ytd", "n_prev_ytd").alias("change_ytd_pct"),
    )


def status_transition_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many reports moved from one status to another between the releases, per division.

    The newer release counts together with the status updates that followed it.  A
    move leads from any older status of a report to any newer one that it did not
    have before, so a status that is merely sent again is none.
    """
    rows = all_report_rows(spark, sf_dir).filter("status_desc is not null").select("release", "dr_no", "area_name", "status_desc")
    older = rows.filter("release = '2010s'").select("dr_no", "area_name", F.col("status_desc").alias("from_status")).distinct()
    updates = spark.read.parquet(f"{sf_dir}/status_updates.parquet").filter("status_desc is not null")
    newer = rows.filter("release = '2020s'").select("dr_no", "status_desc").unionByName(updates.select("dr_no", "status_desc"))
    known = older.select("dr_no", F.col("from_status").alias("status_desc"))
    new = newer.distinct().join(known, ["dr_no", "status_desc"], "left_anti").withColumnRenamed("status_desc", "to_status")
    return older.join(new, "dr_no").groupBy("area_name", "from_status", "to_status").agg(F.count(F.lit(1)).alias("n_reports"))


def monthly_intake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct reports taken in per division code, year and month: area, year, month, n."""
    filed = clean_reports(spark, sf_dir).select("area", "dr_no", parse_stamp("date_rptd").alias("filed")).filter("filed is not null")
    return filed.groupBy("area", F.year("filed").alias("year"), F.month("filed").alias("month")).agg(
        F.count_distinct("dr_no").alias("n")
    )


def forecast_year(counts: DataFrame, year: int, base_years: int) -> DataFrame:
    """Expected reports per division and month of `year`: area, month, n_forecast.

    A division's yearly mean over the `base_years` before is carried on by the city's
    latest yearly growth and spread over the months as the city's reports were.
    Nothing of `year` itself is used.
    """
    past = counts.filter(F.col("year").between(year - max(base_years, 2), year - 1))
    city = {r.year: r.n for r in past.groupBy("year").agg(F.sum("n").alias("n")).collect()}
    last, before = city.get(year - 1, 0), city.get(year - 2, 0)
    growth = (last / before if last and before else 1.0) ** ((base_years + 1) / 2)
    base = past.filter(F.col("year") >= year - base_years)
    total = sum(n for y, n in city.items() if y >= year - base_years) or 1
    share = base.groupBy("month").agg((F.sum("n") / total).alias("share"))
    level = base.groupBy("area").agg((F.sum("n") / base_years * growth).alias("level"))
    months = counts.select("area").distinct().withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    expected = F.coalesce(F.col("level") * F.col("share"), F.lit(0.0)).alias("n_forecast")
    return months.join(level, "area", "left").join(share, "month", "left").select("area", "month", expected)


def _against_actual(counts: DataFrame, forecast: DataFrame, year: int) -> DataFrame:
    actual = counts.filter(F.col("year") == year).select("area", "month", "n")
    return forecast.join(actual, ["area", "month"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))


def division_report_forecast(spark: SparkSession, sf_dir: str, year: int = 2024, last_month: int = 10) -> DataFrame:
    """Forecast and actual reports per division and month of `year`, for staffing.

    How many years to learn from is chosen by a backtest on the year before.
    """
    counts = cut_lineage(monthly_intake(spark, sf_dir))

    def missed(base_years: int) -> float:
        tried = _against_actual(counts, forecast_year(counts, year - 1, base_years), year - 1)
        return tried.agg(F.sum(F.abs(F.col("n") - F.col("n_forecast")))).first()[0] or 0.0

    found = _against_actual(counts, forecast_year(counts, year, min((1, 2, 3), key=missed)), year)
    month = F.make_date(F.lit(year), F.col("month"), F.lit(1)).alias("month")
    return found.filter(F.col("month") <= last_month).select("area", month, F.col("n").alias("n_actual"), "n_forecast")


def open_case_backlog(spark: SparkSession, sf_dir: str, first: date = date(2020, 1, 1), months: int = 58) -> DataFrame:
    """Cases open at the end of each month per division code, and those filed over a year before.

    Updates close and reopen a report; until the first one it is closed if any of its
    rows is.  A report counts in every division that its rows name, and months without
    open cases are listed with 0.  Each report becomes a few spans of months in which
    it is open, and a span adds to a running total where it starts and takes off where
    it ends, so no report is repeated for every month.
    """

    def number(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day) - (first.year * 12 + first.month)

    filed = F.to_date(parse_stamp("date_rptd")).alias("filed")
    rows = clean_reports(spark, sf_dir).select("dr_no", "area", filed, is_closed("status_desc").alias("closed"))
    rows = rows.filter("filed is not null")
    reports = rows.groupBy("dr_no").agg(
        F.min("filed").alias("filed"), F.max("closed").alias("closed"), F.collect_set("area").alias("areas")
    )
    updates = spark.read.parquet(f"{sf_dir}/status_updates.parquet").filter("status_desc is not null")
    # What came before the first month counts as its first update; the last one of a month decides.
    month = F.greatest(number(F.col("arrived_at")), F.lit(0)).alias("month")
    latest = F.max(F.struct("arrived_at", "update_id", is_closed("status_desc").alias("closed")))
    monthly = updates.groupBy("dr_no", month).agg(latest["closed"].alias("closed")).filter(F.col("month") < months)
    moves = monthly.groupBy("dr_no").agg(F.array_sort(F.collect_list(F.struct("month", "closed"))).alias("moves"))

    as_filed = F.array(F.struct(F.lit(-1).alias("month"), F.col("closed")))
    states = F.when(F.col("moves").isNull(), as_filed).otherwise(F.concat(as_filed, "moves"))
    known = reports.join(moves, "dr_no", "left").select("areas", "filed", states.alias("states"))
    spans = F.transform(
        "states",
        lambda s, i: F.struct(
            F.greatest(s["month"], number(F.col("filed")), F.lit(0)).alias("start"),
            F.coalesce(F.get("states", i + 1)["month"], F.lit(months)).alias("end"),
            s["closed"].alias("closed"),
        ),
    )
    is_open = F.filter(spans, lambda s: ~s["closed"] & (s["start"] < s["end"]))
    spans = known.select("areas", "filed", F.inline(is_open)).withColumn("area", F.explode("areas"))
    aged = F.greatest("start", number(F.date_add("filed", 366)))

    def step(at: Column, n_open: int, n_open_year: int) -> Column:
        return F.struct(at.alias("month"), F.lit(n_open).alias("n_open"), F.lit(n_open_year).alias("n_open_year"))

    steps = F.array(step(F.col("start"), 1, 0), step(F.least(aged, "end"), 0, 1), step(F.col("end"), -1, -1))
    counts = ["n_open", "n_open_year"]
    change = spans.select("area", F.inline(steps)).groupBy("area", "month").agg(*[F.sum(c).alias(c) for c in counts])
    calendar = rows.select("area").distinct().withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
    so_far = Window.partitionBy("area").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(change, ["area", "month"], "left").select(
        "area",
        F.add_months(F.lit(first), F.col("month")).alias("month"),
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )
