"""Police stations and great-circle distances from reports to them.

A report is matched to the station of its own division by name: the
station's division equals the report's area_name upper-cased, exactly.  The
station list is a small dimension; Spark's planner broadcasts it on its
measured size, so the report side streams through without a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.geo import EARTH_RADIUS_M, haversine_km
from beatline.operators.storage import cut_lineage
from beatline.sources.dimensions import station_points as _typed_stations
from beatline.sources.incidents import all_report_rows, located, located_reports, read_release


def station_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stations as fid, division, lon, lat (NULL when a coordinate is not a number)."""
    return _typed_stations(spark, sf_dir)


def with_own_station(points: DataFrame, stations: DataFrame, radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Add `distance_km` to the own division's station; NULL when there is none.

    `points` needs area_name, px (longitude) and py (latitude).
    """
    s = stations.select(
        F.col("division").alias("_division"), F.col("lon").alias("_slon"), F.col("lat").alias("_slat")
    )
    joined = points.join(s, F.upper(points["area_name"]) == s["_division"], "left")
    dist = haversine_km(F.col("px"), F.col("py"), F.col("_slon"), F.col("_slat"), radius_m)
    return joined.withColumn("distance_km", dist).drop("_division", "_slon", "_slat")


def station_distance_by_area(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Located reports of the older release per division and their mean distance
    to the division's own station; divisions without a station drop out."""
    pts = located(read_release(spark, sf_dir, "2010s")).select("area_name", "px", "py")
    d = with_own_station(pts, station_points(spark, sf_dir)).filter(F.col("distance_km").isNotNull())
    return (
        d.groupBy("area_name")
        .agg(F.avg("distance_km").alias("avg_distance_km"), F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("area_name").asc())
    )


def incident_station_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every located report row of both releases with its distance to its own station."""
    pts = located(all_report_rows(spark, sf_dir)).select("dr_no", "release", "area_name", "px", "py")
    return with_own_station(pts, station_points(spark, sf_dir)).select("dr_no", "release", "area_name", "distance_km")


def station_list(stations: DataFrame):
    """All stations with coordinates as one array value (a scalar subquery).

    The station list is a bounded dimension; it is evaluated once and handed
    to every task as a constant, so each report is compared with every
    station inside one expression instead of through a join that would emit a
    row per (report, station) pair.
    """
    usable = stations.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return usable.agg(
        F.array_sort(F.collect_list(F.struct(F.col("division"), F.col("lon"), F.col("lat"))))
    ).scalar()


def nearest_station_mismatch(spark: SparkSession, sf_dir: str, radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Per division: reports nearer to another division's station than their own."""
    stations = station_points(spark, sf_dir)
    pts = located_reports(spark, sf_dir).select("area_name", "px", "py")
    own = with_own_station(pts, stations, radius_m).filter(F.col("distance_km").isNotNull())
    nearest = F.array_min(
        F.transform(
            F.col("_stations"),
            lambda s: F.struct(
                haversine_km(F.col("px"), F.col("py"), s["lon"], s["lat"], radius_m).alias("d"),
                s["division"].alias("division"),
            ),
        )
    )
    scored = own.withColumn("_stations", station_list(stations)).withColumn("_near", nearest)
    return scored.groupBy("area_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_near.division") != F.upper(F.col("area_name"))).alias("n_mismatch"),
        F.avg(F.col("distance_km") - F.col("_near.d")).alias("mean_excess_km"),
    )


def approx_distance_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile distance to the own station per division.

    `percentile_approx` keeps a fixed-size quantile sketch per division and
    merges sketches across tasks, so a division with a third of all reports
    costs one sketch, not a sort of its rows.  Rank error is at most
    n / accuracy.
    """
    pts = located_reports(spark, sf_dir).select("area_name", "px", "py")
    d = with_own_station(pts, station_points(spark, sf_dir)).filter(F.col("distance_km").isNotNull())
    q = F.percentile_approx("distance_km", [0.5, 0.9], accuracy)
    return d.groupBy("area_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "area_name", "n", F.col("_q")[0].alias("p50_km"), F.col("_q")[1].alias("p90_km")
    )


# Possible sites lie in the middle of map cells, so many to a degree.
CELLS_PER_DEGREE = 64
# At this level one square holds the whole map.
TOP_LEVEL = math.ceil(math.log2(360 * CELLS_PER_DEGREE))


def _search_level(lon: Column, lat: Column, km: Column) -> Column:
    """Level whose squares, 2 ** level cells wide, are at least as wide as `km` reaches from a point."""
    angle, at = km / (EARTH_RADIUS_M / 1000), F.radians(lat)
    reach = F.degrees(F.asin(F.least(F.sin(angle) / F.cos(at), F.lit(1.0)))) * 1.001
    # Around a pole or across the 180th meridian everything is searched.
    plain = (F.abs(at) + angle < math.pi / 2) & (F.abs(lon) + reach < 180)
    level = F.ceil(F.log2(F.greatest(reach * CELLS_PER_DEGREE, F.lit(1.0))))
    return F.when(plain, level).otherwise(TOP_LEVEL).cast("int")


def _square(cell_x: Column, cell_y: Column, level: int | Column) -> list[Column]:
    size = F.pow(F.lit(2.0), level)
    return [F.floor(cell_x / size), F.floor(cell_y / size)]


def site_savings(points: DataFrame, sites: DataFrame) -> DataFrame:
    """How much nearer a station at each site would be to all reports: cell_x, cell_y, saved.

    points: px, py, n reports there and km, the way to their nearest station; sites:
    cell_x, cell_y.  A point meets only the sites in squares around it that are as wide
    as its way is long, for no site further off can help.  `saved` is in whole
    micrometres, so that the order of adding up cannot break a tie.
    """
    px, py = F.col("px"), F.col("py")
    searched = points.withColumn("level", _search_level(px, py, F.col("km")))
    x, y = _square(F.floor(px * CELLS_PER_DEGREE), F.floor(py * CELLS_PER_DEGREE), F.col("level"))
    around = F.array(*[F.struct((x + i).alias("x"), (y + j).alias("y")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    searched = searched.select("px", "py", "n", "km", "level", F.inline(around))
    placed = sites.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL))))
    x, y = _square(F.col("cell_x"), F.col("cell_y"), F.col("level"))
    placed = placed.select("cell_x", "cell_y", "level", x.alias("x"), y.alias("y"))
    nearer = F.round((F.col("km") - haversine_km(px, py, *_middle(F.col("cell_x"), F.col("cell_y")))) * 1e9)
    met = searched.join(placed, ["level", "x", "y"]).select("cell_x", "cell_y", "n", nearer.cast("decimal(18, 0)").alias("nearer"))
    return met.filter("nearer > 0").groupBy("cell_x", "cell_y").agg(F.sum(F.col("n") * F.col("nearer")).alias("saved"))


def _middle(cell_x: Column, cell_y: Column) -> list[Column]:
    return [(cell_x + 0.5) / CELLS_PER_DEGREE, (cell_y + 0.5) / CELLS_PER_DEGREE]


def new_station_sites(spark: SparkSession, sf_dir: str, picks: int = 5) -> DataFrame:
    """Sites for new police stations, each chosen to shorten the way to all reports most.

    Output per site in order of choice: pick, cell_x, cell_y, saved_km (summed over all
    reports) and mean_km, the mean way afterwards.  Every site counts as a station for
    the next choice; equal ones go by smaller cell_x, then cell_y.  Fewer rows come
    back when no site helps, and none when no station is given to compare with.
    """
    points = located_reports(spark, sf_dir).groupBy("px", "py").agg(F.count(F.lit(1)).alias("n"))
    ways = F.transform("_stations", lambda s: haversine_km(F.col("px"), F.col("py"), s["lon"], s["lat"]))
    points = points.withColumn("_stations", station_list(station_points(spark, sf_dir)))
    points = cut_lineage(points.select("px", "py", "n", F.array_min(ways).alias("km")))
    cells = [F.floor(F.col(c) * CELLS_PER_DEGREE).alias(name) for c, name in (("px", "cell_x"), ("py", "cell_y"))]
    sites = cut_lineage(points.select(*cells).distinct())
    n, left = points.agg(F.sum("n"), F.sum(F.col("n") * F.col("km"))).first()
    savings = cut_lineage(site_savings(points, sites))
    chosen = []
    for pick in range(1, picks + 1):
        if chosen:
            # Only reports that are nearer to the last choice change what a site saves.
            way = haversine_km(F.col("px"), F.col("py"), *_middle(F.lit(best.cell_x), F.lit(best.cell_y)))
            nearer = points.filter(way < F.col("km"))
            before = site_savings(nearer, sites).withColumn("saved", -F.col("saved"))
            after = site_savings(nearer.withColumn("km", way), sites)
            changed = savings.unionByName(before).unionByName(after).groupBy("cell_x", "cell_y").agg(F.sum("saved").alias("saved"))
            savings = cut_lineage(changed.filter("saved > 0"))
            points = points.withColumn("km", F.least("km", way))
        best = savings.orderBy(F.desc("saved"), "cell_x", "cell_y").first()
        if best is None:
            break
        saved = float(best.saved) / 1e9
        left -= saved
        chosen.append((pick, best.cell_x, best.cell_y, saved, left / n))
    return spark.createDataFrame(chosen, "pick int, cell_x bigint, cell_y bigint, saved_km double, mean_km double")
