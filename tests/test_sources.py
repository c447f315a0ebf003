"""Readers, typing expressions and small operators on hand-made rows.

All rows and files below are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from beatline.functions.parsing import (
    age_band,
    coordinate,
    is_closed,
    method_codes,
    normalize_address,
    occurrence_hour,
    parse_currency,
    parse_int,
    parse_stamp,
)
from beatline.operators.ranking import order_by_number, top_and_bottom, top_n_per_group
from beatline.plans import questions
from beatline.sources.blocks import flatten_blocks, read_feature_collection
from beatline.sources.files import read_csv_table, snake_case


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_stamps(spark):
    vals = [
        "03/15/2014 12:00:00 AM",
        "03/15/2014 12:30:00 PM",
        "03/15/2014 01:05:09 PM",
        "02/30/2014 12:00:00 AM",
        "02/29/2016 12:00:00 AM",
        "3/15/2014 12:00:00 AM",
        "DATE OCC",
        "03/15/2014 13:00:00 PM",
        "03/15/2014 12:61:00 AM",
        None,
    ]
    got = [str(r[0]) if r[0] else None for r in one_col(spark, vals).select(parse_stamp("v")).collect()]
    assert got == [
        "2014-03-15 00:00:00",
        "2014-03-15 12:30:00",
        "2014-03-15 13:05:09",
        None,
        "2016-02-29 00:00:00",
        None,
        None,
        None,
        None,
        None,
    ]


def test_numbers_and_bands(spark):
    vals = [" 17 ", "-3", "0", "17.5", "abc", None, "+70", "24", "25", "64", "65"]
    rows = one_col(spark, vals).select(parse_int("v").alias("a"), age_band(parse_int("v")).alias("b")).collect()
    assert [r.a for r in rows] == [17, -3, 0, None, None, None, 70, 24, 25, 64, 65]
    assert [r.b for r in rows] == [
        "Children",
        "Children",
        "Children",
        "Unknown",
        "Unknown",
        "Unknown",
        "Elderly",
        "Young Adult",
        "Adult",
        "Adult",
        "Elderly",
    ]
    money = one_col(spark, ["$52,806", "---", "$250,001+", None, ""]).select(parse_currency("v")).collect()
    assert [r[0] for r in money] == [52806.0, None, None, None, None]
    coords = one_col(spark, ["0", "0.0", " 34.5 ", "x", None]).select(coordinate("v")).collect()
    assert [r[0] for r in coords] == [None, None, 34.5, None, None]


def test_text_helpers(spark):
    rows = one_col(spark, ["  100   N  MAIN   ST ", "5", "1530", "2400", "1261", None]).select(
        normalize_address("v").alias("a"), occurrence_hour("v").alias("h")
    ).collect()
    assert rows[0].a == "100 N MAIN ST"
    assert [r.h for r in rows] == [None, 0, 15, None, None, None]
    codes = one_col(spark, ["0416  1822 0416", "", None]).select(method_codes("v").alias("c")).collect()
    assert codes[0].c == ["0416", "1822", "0416"] and codes[1].c == [] and codes[2].c is None
    closed = one_col(spark, ["Invest Cont", "UNK", "Adult Arrest", None]).select(is_closed("v")).collect()
    assert [r[0] for r in closed] == [False, False, True, False]


def _write_csv(path, header, rows):
    with open(path, "w") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join("" if v is None else v for v in r) + "\n")


def test_generic_csv_reader(spark, scratch_dir):
    path = os.path.join(scratch_dir, "income.csv")
    _write_csv(path, ["Zip Code", "Community", "Estimated Median Income"], [["90001", "A", '"$1,000"'], ["90002", "B", None]])
    df = read_csv_table(spark, path)
    assert df.columns == ["zip_code", "community", "estimated_median_income"]
    assert [r.estimated_median_income for r in df.orderBy("zip_code").collect()] == ["$1,000", None]
    assert snake_case("Part 1-2") == "part_1_2"


def test_feature_collection_reader(spark, scratch_dir):
    square = [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]
    doc = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": {"OBJECTID": 1, "COMM": "A", "CITY": "X", "ZCTA10": "9", "POP_2010": 5, "HOUSING10": 2}, "geometry": {"type": "Polygon", "coordinates": square}},
            {"type": "Feature", "properties": {"OBJECTID": 2, "COMM": "B", "CITY": "X", "ZCTA10": "9", "POP_2010": 1, "HOUSING10": 1}, "geometry": {"type": "MultiPolygon", "coordinates": [square, [[[2, 2], [3, 2], [3, 3], [2, 2]]]]}},
            {"type": "Feature", "properties": {"OBJECTID": 3, "COMM": None, "CITY": "X", "ZCTA10": None, "POP_2010": 0, "HOUSING10": 0}, "geometry": None},
        ],
    }
    path = os.path.join(scratch_dir, "blocks.geojson")
    with open(path, "w") as f:
        json.dump(doc, f, indent=2)
    flat = flatten_blocks(read_feature_collection(spark, path)).orderBy("objectid").collect()
    assert [r.objectid for r in flat] == [1, 2, 3]
    assert [r.geom_type for r in flat] == ["Polygon", "MultiPolygon", None]
    assert len(flat[0].polygons) == 1 and len(flat[1].polygons) == 2 and flat[2].polygons is None
    assert flat[1].comm == "B" and flat[0].pop_2010 == 5


def test_rankings(spark):
    df = spark.createDataFrame(
        [("a", "x", 5), ("a", "y", 5), ("a", "z", 1), ("b", "x", 2)], "g string, k string, v int"
    )
    top = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("k").asc()], 2).orderBy("g", "rank").collect()
    assert [(r.g, r.k, r.rank) for r in top] == [("a", "x", 1), ("a", "y", 2), ("b", "x", 1)]
    tiers = top_and_bottom(df, "v", 1, "k").collect()
    assert sorted((r.tier, r.k, r.position) for r in tiers) == [("highest", "x", 1), ("lowest", "z", 1)]
    nums = one_col(spark, ["10", "9", "x", "100"])
    assert [r.v for r in order_by_number(nums, "v").collect()] == ["100", "10", "9", "x"]


@pytest.mark.parametrize("hint", ["broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl"])
def test_join_hints_change_no_rows(spark, hint):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    sf = os.path.join(root, "sf0.001")
    plain = questions.community_income_profile(spark, sf)
    hinted = questions.community_income_profile(spark, sf, hint)
    assert plain.exceptAll(hinted).count() == 0 and hinted.exceptAll(plain).count() == 0


def test_doubled_quotes_and_backslashes_in_csv(spark, tmp_path):
    (tmp_path / "t.csv").write_text('A B,c\n"say ""hi"", now",\\x\n"", pad \n')
    rows = [tuple(r) for r in read_csv_table(spark, str(tmp_path / "t.csv")).collect()]
    assert rows == [('say "hi", now', "\\x"), (None, " pad ")]


def test_sql_ranking_groups_rows_by_digest(spark, sf001):
    plan = questions.closure_top3_by_year_rounded(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [digest" in plan and "Aggregate [r#" not in plan
