"""Census geography: block measures, dissolved community regions, point placement.

Community regions are dissolved from the main city's blocks once per job
as a small edge table (it grows with the number of blocks, never with the
number of reports).  Reports are placed into regions by the grid join of
`operators.containment`, which broadcasts the checked region-cell table and
streams the report side without shuffling it.
"""

from __future__ import annotations

import json
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.functions.rings import link_polygons
from beatline.functions.geo import EARTH_RADIUS_M, edge_sphere_area_term
from beatline.operators.containment import points_in_regions, points_inside_any, region_cells
from beatline.operators.graph import connected_components
from beatline.operators.storage import cut_lineage, fingerprint_work_dir, has_success_marker, list_names, stored_table
from beatline.operators.ranking import top_n_per_group
from beatline.operators.polygons import (
    boundary_measures,
    canonical_edge,
    crossing_cuts,
    edge_length,
    shoelace_term,
    directed_edges,
    dissolve,
    edge_vertices,
    explode_rings,
    shared_boundaries,
    split_edges,
    union_boundary,
    vertex_cuts,
)
from beatline.sources.blocks import block_features, city_blocks, distinct_blocks
from beatline.functions.parsing import is_closed
from beatline.plans.stations import station_points, with_own_station
from beatline.sources.dimensions import descent_labels, label_descent, zip_incomes
from beatline.sources.incidents import located_reports

# Grid resolution of the point-in-region join, in cells per degree.
CELLS_PER_DEGREE = 64


# What tells one edge of a block from another.
EDGE_ID = ["objectid", "part", "ring", "seq"]


def block_edges(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Directed edges of the given blocks, split at every vertex of those blocks
    that lies inside an edge and where edges of one region cross, so that blocks meet
    vertex to vertex."""
    edges = directed_edges(blocks, ["objectid", *keys])
    cuts = vertex_cuts(edges, edge_vertices(edges), EDGE_ID).unionByName(crossing_cuts(edges, keys, EDGE_ID))
    # Dissolving, measures and the test for overlaps all read the split edges.
    return cut_lineage(split_edges(edges, cuts, EDGE_ID))


def region_boundary(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Boundary edges of the union of the blocks of each region."""
    return union_boundary(block_edges(blocks, keys), keys, ["objectid", "part"])


def region_polygons(boundary: DataFrame, keys: list[str]) -> DataFrame:
    """Each region as one GeoJSON MultiPolygon: keys, geometry.

    One task links the boundary edges of a region; those number far fewer than the
    edges of its blocks.
    """
    schema = T.StructType([*[boundary.schema[k] for k in keys], T.StructField("geometry", T.StringType())])

    def link(edges: pd.DataFrame) -> pd.DataFrame:
        parts = link_polygons([tuple(e) for e in edges[["x1", "y1", "x2", "y2"]].to_numpy().tolist()])
        geometry = json.dumps({"type": "MultiPolygon", "coordinates": parts})
        return edges[keys].head(1).assign(geometry=geometry)

    return boundary.groupBy(*keys).applyInPandas(link, schema)


def community_polygons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The region of each main-city community as GeoJSON, for maps: comm, geometry."""
    return region_polygons(community_boundary(block_features(spark, sf_dir)), ["comm"])


def write_feature_collection(layer: DataFrame, path: str) -> None:
    """Write regions (comm, geometry and further properties) as one GeoJSON FeatureCollection.

    `path` becomes a folder with one text file, since a collection is a single JSON
    value; one task passes the features on row by row.  An empty layer gives an empty file.
    """
    order = Window.orderBy("comm")
    properties = F.to_json(F.struct(*[c for c in layer.columns if c != "geometry"]), {"ignoreNullFields": "false"})
    start = F.when(F.row_number().over(order) == 1, '{"type": "FeatureCollection", "features": [').otherwise(",")
    end = F.when(F.lead(F.lit(1)).over(order).isNull(), "]}").otherwise("")
    feature = F.concat(F.lit('{"type": "Feature", "properties": '), properties, F.lit(', "geometry": '), "geometry", F.lit("}"))
    layer.select(F.concat(start, feature, end).alias("value")).write.mode("errorifexists").text(path)


def community_map_layer(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the main city's communities as a GeoJSON map layer and list its features.

    Output per community: comm, geometry (GeoJSON MultiPolygon), n_polygons, n_holes.
    The FeatureCollection is written to a new folder under `out_dir`, by default in
    the shared folder, unless a finished one for these blocks is there already.
    """
    source = f"{sf_dir}/census_blocks.parquet"
    regions = stored_table(spark, "community_polygons", [source], lambda: community_polygons(spark, sf_dir))
    parts = F.from_json(F.get_json_object("geometry", "$.coordinates"), "array<array<array<array<double>>>>")
    holes = F.aggregate(parts, F.lit(0), lambda n, rings: n + F.size(rings) - 1)
    layer = regions.select(
        "comm", "geometry", F.size(parts).cast("bigint").alias("n_polygons"), holes.cast("bigint").alias("n_holes")
    )
    base = fingerprint_work_dir(spark, "community_map_layer", [source]) if out_dir is None else out_dir
    if not any(has_success_marker(spark, f"{base}/{name}") for name in list_names(spark, base)):
        write_feature_collection(layer, f"{base}/layer-{uuid.uuid4().hex}")
    return layer


def community_boundary(blocks: DataFrame, include_null: bool = True) -> DataFrame:
    """Dissolved boundary edges of each main-city community (keyed by comm)."""
    la = city_blocks(blocks)
    if not include_null:
        la = la.filter(F.col("comm").isNotNull())
    return region_boundary(la, ["comm"])


def community_cells(blocks: DataFrame, include_null: bool = True) -> DataFrame:
    return region_cells(community_boundary(blocks, include_null), ["comm"], CELLS_PER_DEGREE)


def stored_community_cells(spark: SparkSession, sf_dir: str, include_null: bool = True) -> DataFrame:
    """Community region cells of a table folder, built once per block-file
    fingerprint and read back by every placement job after that."""
    return stored_table(
        spark,
        "community_cells",
        [f"{sf_dir}/census_blocks.parquet"],
        lambda: community_cells(block_features(spark, sf_dir), include_null),
        params=f"{CELLS_PER_DEGREE}/{include_null}",
    )


def block_feature_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per block feature with typed properties and geometry measures.

    Counts are taken from the geometry as written (every coordinate pair,
    closing repeats included).  Area is the planar shoelace area in squared
    degrees, outer rings counted positive and holes negative whatever their
    direction.  All measures are computed inside the row with higher-order
    functions: no explode, no shuffle.
    """
    blocks = block_features(spark, sf_dir)
    polys = F.col("polygons")

    def ring_area(r: Column) -> Column:
        n = F.size(r)
        terms = F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: r[i][0] * r[(i + 1) % n][1] - r[(i + 1) % n][0] * r[i][1],
        )
        return F.abs(F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t) / 2.0)

    def part_area(p: Column) -> Column:
        signed = F.transform(p, lambda r, i: F.when(i == 0, ring_area(r)).otherwise(-ring_area(r)))
        return F.aggregate(signed, F.lit(0.0), lambda acc, a: acc + a)

    have = polys.isNotNull()
    return blocks.select(
        "objectid",
        "comm",
        "city",
        "zcta10",
        "pop_2010",
        "housing10",
        "geom_type",
        F.when(have, F.size(polys)).alias("n_parts"),
        F.when(have, F.aggregate(polys, F.lit(0), lambda acc, p: acc + F.size(p))).alias("n_rings"),
        F.when(
            have,
            F.aggregate(
                polys, F.lit(0), lambda acc, p: acc + F.aggregate(p, F.lit(0), lambda a2, r: a2 + F.size(r))
            ),
        ).alias("n_vertices"),
        F.when(have, F.aggregate(polys, F.lit(0.0), lambda acc, p: acc + part_area(p))).alias("area_sq_deg"),
    )


def community_boundaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each main-city community dissolved into one region, with its measures."""
    blocks = city_blocks(block_features(spark, sf_dir))
    boundary = region_boundary(blocks, ["comm"])
    counts = blocks.groupBy("comm").agg(F.countDistinct("objectid").alias("n_blocks"))
    m = boundary_measures(boundary, ["comm"])
    joined = counts.join(m, counts["comm"].eqNullSafe(m["comm"]), "left")
    return joined.select(
        counts["comm"],
        "n_blocks",
        F.coalesce("area_sq_deg", F.lit(0.0)).alias("area_sq_deg"),
        F.coalesce("perimeter_deg", F.lit(0.0)).alias("perimeter_deg"),
        F.coalesce("n_boundary_edges", F.lit(0)).cast("bigint").alias("n_boundary_edges"),
    )


def _one_row(measures: dict[str, DataFrame]) -> DataFrame:
    """Gather single-value aggregates (each a one-row, one-column frame) into one row."""
    parts = [
        df.toDF("_v").select(F.lit(name).alias("_m"), F.col("_v").cast("double").alias("_v"))
        for name, df in measures.items()
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(*[F.max(F.when(F.col("_m") == name, F.col("_v"))).alias(name) for name in measures])


def city_outline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All main-city blocks dissolved into one region: area, perimeter, holes.

    Holes come from the Euler characteristic of the block complex
    (vertices - edges + faces, a face with h holes counting 1 - h) and the
    number of connected pieces: holes = pieces - characteristic.  Pieces are
    connected components of block parts that share a vertex.  A hole that
    touches another ring of its part counts as one ring with it.
    """
    blocks = city_blocks(block_features(spark, sf_dir)).withColumn("_all", F.lit(1))
    edges = block_edges(blocks, ["_all"])
    boundary = union_boundary(edges, ["_all"], ["objectid", "part"])
    rings = explode_rings(blocks, ["objectid"])
    # Parts sharing a vertex are linked to the smallest part at that vertex.
    node = F.struct("objectid", "part").alias("node")
    verts = edges.groupBy(node, F.col("x1").alias("vx"), F.col("y1").alias("vy")).agg(
        (F.count_distinct("ring") - 1).alias("_touching")
    )
    hub = verts.groupBy("vx", "vy").agg(F.min("node").alias("_hub"))
    links = verts.join(hub, ["vx", "vy"]).select(F.col("node").alias("src"), F.col("_hub").alias("dst"))
    comps = connected_components(rings.select(node), links)
    row = _one_row(
        {
            "n_blocks": blocks.agg(F.countDistinct("objectid")),
            "area_sq_deg": boundary.agg(F.sum(shoelace_term())),
            "perimeter_deg": boundary.agg(F.sum(edge_length())),
            "v": edge_vertices(edges).agg(F.count(F.lit(1))),
            "e": canonical_edge(edges).select("ax", "ay", "bx", "by").distinct().agg(F.count(F.lit(1))),
            "f": rings.groupBy("objectid", "part").agg(F.count(F.lit(1)).alias("_r")).agg(F.sum(2 - F.col("_r"))),
            "t": verts.agg(F.sum("_touching")),
            "c": comps.agg(F.countDistinct("component")),
        }
    )
    return row.select(
        F.col("n_blocks").cast("bigint"),
        F.coalesce("area_sq_deg", F.lit(0.0)).alias("area_sq_deg"),
        F.coalesce("perimeter_deg", F.lit(0.0)).alias("perimeter_deg"),
        (F.col("c") - (F.col("v") - F.col("e") + F.col("f") + F.col("t"))).cast("bigint").alias("n_holes"),
    )


def community_adjacency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of communities whose regions share boundary of positive length."""
    boundary = community_boundary(block_features(spark, sf_dir), include_null=False)
    return shared_boundaries(boundary, "comm")


def community_connected_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Communities grouped into connected regions of mutually bordering ones."""
    blocks = block_features(spark, sf_dir)
    boundary = community_boundary(blocks, include_null=False)
    pairs = shared_boundaries(boundary, "comm").select(F.col("comm_a").alias("src"), F.col("comm_b").alias("dst"))
    nodes = boundary.select(F.col("comm").alias("node")).distinct()
    comps = connected_components(nodes, pairs)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(F.col("node").alias("comm"), "component", "component_size")


def community_areas_km2(boundary: DataFrame, radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Area of each dissolved region on the sphere, in square kilometres."""
    r_km = radius_m / 1000.0
    return boundary.groupBy("comm").agg(
        (F.sum(edge_sphere_area_term(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))) * (r_km * r_km)).alias(
            "area_km2"
        )
    )


def zip_block_pairs(spark: SparkSession, sf_dir: str, hint: str | None = None) -> DataFrame:
    """Every block row paired with each ZIP income row of its ZIP code.

    `hint` optionally forces a join strategy on the income side
    ('broadcast', 'merge', 'shuffle_hash' or 'shuffle_replicate_nl'); the
    rows are the same whichever strategy runs.
    """
    blocks = block_features(spark, sf_dir)
    z = zip_incomes(spark, sf_dir)
    if hint:
        z = z.hint(hint)
    return blocks.join(z, blocks["zcta10"] == z["zip_code"], "inner")


def block_income_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per city: blocks and residents with a readable ZIP income."""
    blocks = distinct_blocks(block_features(spark, sf_dir).dropDuplicates())
    z = zip_incomes(spark, sf_dir)
    per_zip = z.groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("_n_rows"), F.max(F.col("readable").cast("int")).alias("_readable")
    )
    joined = blocks.join(per_zip, blocks["zcta10"] == per_zip["zip_code"], "left")
    matched = F.col("_n_rows").isNotNull()
    readable = F.coalesce(F.col("_readable"), F.lit(0)) == 1
    return joined.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.count_if(matched).alias("n_matched"),
        F.count_if(readable).alias("n_readable"),
        F.sum("pop_2010").alias("population"),
        F.coalesce(F.sum(F.when(readable, F.col("pop_2010"))), F.lit(0)).cast("bigint").alias("population_readable"),
        F.count_if(F.col("_n_rows") > 1).alias("n_multi_zip"),
    )


def location_grid_heatmap(spark: SparkSession, sf_dir: str, cells_per_degree: int = 64) -> DataFrame:
    """Located reports per grid cell (1/cells_per_degree degree) and occurrence year."""
    g = float(cells_per_degree)
    pts = located_reports(spark, sf_dir)
    return pts.groupBy(
        F.floor(F.col("px") * g).alias("cell_x"),
        F.floor(F.col("py") * g).alias("cell_y"),
        F.year("occurred").alias("year"),
    ).agg(F.count(F.lit(1)).alias("n"))


def incidents_per_block(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Located reports strictly inside each census block (any city)."""
    blocks = distinct_blocks(block_features(spark, sf_dir).filter(F.col("polygons").isNotNull()))
    boundary = dissolve(directed_edges(blocks, ["objectid"]), ["objectid"])
    cells = region_cells(boundary, ["objectid"], CELLS_PER_DEGREE)
    placed = points_in_regions(located_reports(spark, sf_dir).select("px", "py"), cells, ["objectid"])
    counts = placed.groupBy("objectid").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(blocks.select("objectid", "comm", "city"), "objectid").select("objectid", "comm", "city", "n")


def incidents_per_community(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Located reports strictly inside each dissolved community, by occurrence year."""
    cells = stored_community_cells(spark, sf_dir)
    pts = located_reports(spark, sf_dir).select("px", "py", F.year("occurred").alias("year"))
    return points_in_regions(pts, cells, ["comm"]).groupBy("comm", "year").agg(F.count(F.lit(1)).alias("n"))


def incidents_outside_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per division, located reports outside every community region of the main city."""
    cells = stored_community_cells(spark, sf_dir)
    pts = located_reports(spark, sf_dir).select("area_name", "px", "py")
    totals = pts.groupBy("area_name").agg(F.count(F.lit(1)).alias("n_located"))
    outside = points_inside_any(pts, cells, inside=False).groupBy("area_name").agg(
        F.count(F.lit(1)).alias("n_outside")
    )
    joined = totals.join(outside, "area_name", "left").withColumn(
        "n_outside", F.coalesce("n_outside", F.lit(0)).cast("bigint")
    )
    return joined.select(
        "area_name", "n_located", "n_outside", (F.col("n_outside") * 100.0 / F.col("n_located")).alias("outside_pct")
    )


def community_incident_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reports per square kilometre of each dissolved community."""
    boundary = community_boundary(block_features(spark, sf_dir))
    cells = stored_community_cells(spark, sf_dir)
    pts = located_reports(spark, sf_dir).select("px", "py")
    counts = points_in_regions(pts, cells, ["comm"]).groupBy("comm").agg(F.count(F.lit(1)).alias("n"))
    areas = community_areas_km2(boundary).filter(F.col("area_km2") > 0)
    joined = areas.join(counts, areas["comm"].eqNullSafe(counts["comm"]), "left")
    n = F.coalesce(counts["n"], F.lit(0)).cast("bigint")
    return joined.select(areas["comm"], n.alias("n"), "area_km2", (n / F.col("area_km2")).alias("density"))


def closure_rate_by_community_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Closed share per community and occurrence year, placing reports by their point."""
    cells = stored_community_cells(spark, sf_dir, include_null=False)
    pts = (
        located_reports(spark, sf_dir)
        .select("px", "py", F.year("occurred").alias("year"), is_closed("status_desc").alias("_closed"))
        .filter(F.col("year").isNotNull())
    )
    placed = points_in_regions(pts, cells, ["comm"])
    return (
        placed.groupBy("comm", "year")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if("_closed").alias("closed"))
        .withColumn("closed_pct", F.col("closed") * 100.0 / F.col("total"))
    )


def descent_by_community(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Victim descent label counts per community, over located reports."""
    cells = stored_community_cells(spark, sf_dir, include_null=False)
    pts = located_reports(spark, sf_dir).filter(F.col("vict_descent").isNotNull()).select("px", "py", "vict_descent")
    per_code = points_in_regions(pts, cells, ["comm"]).groupBy("comm", "vict_descent").agg(
        F.count(F.lit(1)).alias("_n")
    )
    labelled = label_descent(per_code, descent_labels(spark, sf_dir))
    return labelled.groupBy("comm", "vict_descent_full").agg(F.sum("_n").alias("n"))


def community_station_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean and largest distance from each community's reports to their own stations."""
    cells = stored_community_cells(spark, sf_dir, include_null=False)
    pts = with_own_station(located_reports(spark, sf_dir), station_points(spark, sf_dir)).filter(
        F.col("distance_km").isNotNull()
    )
    placed = points_in_regions(pts.select("px", "py", "distance_km"), cells, ["comm"])
    return placed.groupBy("comm").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("distance_km").alias("avg_distance_km"),
        F.max("distance_km").alias("max_distance_km"),
    )


def division_boundary_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each division's reports reach into communities another division mainly serves.

    Located, de-duplicated reports are placed in main-city communities.  A
    community's main division is the one with most reports inside it (ties
    by name).  Per division: n_placed (its reports inside some community),
    n_elsewhere (those inside a community whose main division is another)
    and elsewhere_pct.
    """
    cells = stored_community_cells(spark, sf_dir, include_null=False)
    placed = points_in_regions(located_reports(spark, sf_dir).select("area_name", "px", "py"), cells, ["comm"])
    per = placed.groupBy("comm", "area_name").agg(F.count(F.lit(1)).alias("_n"))
    main = top_n_per_group(per, ["comm"], [F.col("_n").desc(), F.col("area_name").asc()], 1).select(
        "comm", F.col("area_name").alias("_main")
    )
    joined = per.join(main, "comm")
    return (
        joined.groupBy("area_name")
        .agg(
            F.sum("_n").alias("n_placed"),
            F.coalesce(F.sum(F.when(F.col("area_name") != F.col("_main"), F.col("_n"))), F.lit(0)).alias("n_elsewhere"),
        )
        .withColumn("elsewhere_pct", F.col("n_elsewhere") * 100.0 / F.col("n_placed"))
    )


__all__ = [
    "CELLS_PER_DEGREE",
    "block_edges",
    "community_boundary",
    "community_cells",
    "block_feature_load",
    "community_boundaries",
    "city_outline",
    "community_adjacency",
    "community_connected_regions",
    "community_areas_km2",
    "zip_block_pairs",
    "block_income_coverage",
    "location_grid_heatmap",
    "division_boundary_drift",
    "points_in_regions",
    "points_inside_any",
]
