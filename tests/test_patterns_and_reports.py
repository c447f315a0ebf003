"""Patterns, periodic reports, forecasts, closures and station sites, on made-up reports."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from beatline.functions.parsing import parse_currency, parse_int, parse_number, parse_stamp
from beatline.plans import  reports
from beatline.streaming.clearance import UPDATE_SCHEMA, current_closures, first_closures


def stamp(day: date) -> str:
    return day.strftime("%m/%d/%Y 12:00:00 AM")


def test_a_trailing_line_break_makes_text_unreadable(spark):
    row = spark.createDataFrame([("25\n", "$1,000\n", "01/02/2012 12:00:00 AM\n")], "n string, money string, at string")
    assert tuple(row.select(parse_int("n"), parse_number("n"), parse_currency("money"), parse_stamp("at")).first()) == (None,) * 4


def kilometres(x1, y1, x2, y2):
    p, q = math.radians(y1), math.radians(y2)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(x2 - x1) / 2) ** 2
    return 2 * 6371.008 * math.asin(math.sqrt(h))


def near_repeats(rows, days, metres):
    """Offence -> followed reports, from every pair of rows."""
    found = {}
    for a in rows:
        found.setdefault(a[1], set())
        for b in rows:
            if a[1] == b[1] and a[0] != b[0] and 1 <= (b[2] - a[2]).days <= days:
                if kilometres(*a[3:], *b[3:]) <= metres / 1000:
                    found[a[1]].add(a[0])
    return found


def test_forecast_beats_last_year_and_ignores_the_future(spark, sf01):
    got = reports.division_report_forecast(spark, sf01).collect()
    counts = reports.monthly_intake(spark, sf01)
    last = {(r.area, r.month): r.n for r in counts.filter("year = 2023").collect()}
    missed = sum(abs(r.n_forecast - r.n_actual) for r in got)
    assert len(got) == 210 and all(r.n_forecast >= 0 for r in got)
    assert missed <= 0.9 * sum(abs(last.get((r.area, r.month.month), 0) - r.n_actual) for r in got)
    changed = counts.withColumn("n", F.when(F.col("year") == 2024, F.col("n") * 5).otherwise(F.col("n")))
    first, second = (sorted(reports.forecast_year(c, 2024, 2).collect()) for c in (counts, changed))
    assert first == second


def test_first_closure_whatever_the_order_of_arrival(spark, scratch_dir):
    draw = random.Random(8)
    start = datetime(2022, 1, 1)
    statuses = ["Invest Cont", "Adult Arrest", "Juv Other", "UNK", None]
    updates = [
        (i, str(draw.randrange(30)), draw.choice("AB"), "-", draw.choice(statuses), start + timedelta(hours=draw.randrange(40)))
        for i in range(200)
    ]
    want = {}
    for u in sorted(updates, key=lambda u: (u[5], u[0])):
        if u[4] not in (None, "Invest Cont", "UNK"):
            want.setdefault(u[1], (u[5], u[0], u[2], u[4]))
    for run in range(2):
        draw.shuffle(updates)
        source, base = f"{scratch_dir}/{run}/in", f"{scratch_dir}/{run}/out"
        # Two runs of the stream, the second with new files and updates sent again.
        for part in (updates[:90], updates[60:]):
            spark.createDataFrame(part, UPDATE_SCHEMA).repartition(3).write.mode("append").parquet(source)
            first_closures(spark, source, base, files_per_batch=2)
        assert {r.dr_no: tuple(r["first"]) for r in current_closures(spark, base).collect()} == want


def series_by_pairs(rows):
    """(offence, smallest number, size) of every series, by comparing every pair of rows."""
    joined = {(r[1], r[0]): {(r[1], r[0])} for r in rows}
    for a in rows:
        for b in rows:
            alike = 2 * len(a[5] & b[5]) >= len(a[5] | b[5]) and abs((a[2] - b[2]).days) <= 30
            if a[1] == b[1] and a[0] != b[0] and alike and kilometres(*a[3:5], *b[3:5]) <= 1:
                both = joined[a[1], a[0]] | joined[b[1], b[0]]
                joined.update(dict.fromkeys(both, both))
    return {(*min(s), len(s)) for s in joined.values() if len(s) > 1}


def write_stations(spark, folder, places):
    rows = [(i, "A", "", "", repr(float(x)), repr(float(y))) for i, (x, y) in enumerate(places)]
    schema = "fid long, division string, location string, prec string, x string, y string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/police_stations.parquet")
