"""Planar polygon work as ordinary DataFrame jobs.

Polygons are broken into directed boundary edges, one row each, oriented
so that the polygon lies on the edge's left (outer rings counter-clockwise,
holes clockwise, whatever direction the input rings run).  On that edge
table:

* dissolving is a group-by: an edge shared by two polygons of one region
  appears once in each direction and cancels, leaving the region's boundary,
  holes included; where polygons overlap, edges are also cut at their crossings and
  pieces inside another polygon go;
* areas are sums of shoelace terms, perimeters sums of lengths;
* adjacency is a group-by on undirected edges across regions.

Input coordinates are assumed to lie on a binary lattice (here 1/4096 of a
degree), so the cross products used for on-edge and collinearity tests are
computed exactly in double precision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.operators.containment import points_in_regions, region_cells

EDGE_FIELDS = ["x1", "y1", "x2", "y2"]


def _ring_signed_area(pts: Column) -> Column:
    """Shoelace area of a closed ring given as array<array<double>> (positive if CCW)."""
    n = F.size(pts)
    return (
        F.aggregate(
            F.sequence(F.lit(0), n - 2),
            F.lit(0.0),
            lambda acc, i: acc
            + pts[i][0] * pts[i + 1][1]
            - pts[i + 1][0] * pts[i][1],
        )
        / 2.0
    )


def _closed(pts: Column) -> Column:
    """The ring with its first vertex repeated at the end if the input omits it."""
    last = F.element_at(pts, -1)
    return F.when(
        (last[0] == pts[0][0]) & (last[1] == pts[0][1]), pts
    ).otherwise(F.concat(pts, F.array(pts[0])))


def explode_rings(df: DataFrame, keys: list[str], polygons: str = "polygons") -> DataFrame:
    """One row per ring: keys, part, ring (0 = outer), pts (closed vertex list)."""
    parts = df.select(*keys, F.posexplode(polygons).alias("part", "rings"))
    rings = parts.select(*keys, "part", F.posexplode("rings").alias("ring", "pts"))
    return rings.filter(F.size("pts") >= 3).withColumn("pts", _closed(F.col("pts")))


def ring_measures(rings: DataFrame) -> DataFrame:
    """Adds `signed_area` and `n_pts` (vertices including the closing repeat)."""
    return rings.withColumns({"signed_area": _ring_signed_area(F.col("pts")), "n_pts": F.size("pts")})


def directed_edges(df: DataFrame, keys: list[str], polygons: str = "polygons") -> DataFrame:
    """Boundary edges of every polygon, region on the left.

    Output: keys, part, ring, seq (edge position in the ring), x1, y1, x2, y2.
    Zero-length edges (repeated vertices) are dropped.
    """
    rings = ring_measures(explode_rings(df, keys, polygons))
    # Outer rings run counter-clockwise and holes clockwise; flip rings that don't.
    flip = (F.col("ring") == 0) != (F.col("signed_area") > 0)
    pts = F.col("pts")
    edges = F.transform(
        F.sequence(F.lit(0), F.size(pts) - 2),
        lambda i: F.struct(
            i.alias("seq"),
            pts[i][0].alias("ax"),
            pts[i][1].alias("ay"),
            pts[i + 1][0].alias("bx"),
            pts[i + 1][1].alias("by"),
        ),
    )
    e = rings.select(*keys, "part", "ring", flip.alias("flip"), F.explode(edges).alias("e"))
    f = F.col("flip")
    return e.select(
        *keys,
        "part",
        "ring",
        F.col("e.seq").alias("seq"),
        F.when(f, F.col("e.bx")).otherwise(F.col("e.ax")).alias("x1"),
        F.when(f, F.col("e.by")).otherwise(F.col("e.ay")).alias("y1"),
        F.when(f, F.col("e.ax")).otherwise(F.col("e.bx")).alias("x2"),
        F.when(f, F.col("e.ay")).otherwise(F.col("e.by")).alias("y2"),
    ).filter((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))


def _in_cells(edges: DataFrame, cells_per_degree: int) -> DataFrame:
    """Each edge once for every grid cell (_cx, _cy) of its bounding box."""
    g = float(cells_per_degree)

    def span(a: str, b: str) -> Column:
        return F.explode(F.sequence(F.floor(F.least(a, b) * g), F.floor(F.greatest(a, b) * g)))

    return edges.withColumn("_cx", span("x1", "x2")).withColumn("_cy", span("y1", "y2"))


def vertex_cuts(edges: DataFrame, vertices: DataFrame, edge_id: list[str], cells_per_degree: int = 64) -> DataFrame:
    """Where input vertices lie strictly inside an edge: _eid, vx, vy.

    `vertices` has columns vx, vy.  Candidates meet through an equi-join on grid cells,
    then an exact collinearity test keeps true T-junctions.
    """
    g = float(cells_per_degree)
    e = _in_cells(edges.select(F.struct(*edge_id).alias("_eid"), *EDGE_FIELDS), cells_per_degree)
    v = vertices.select("vx", "vy").distinct().withColumns({"_cx": F.floor(F.col("vx") * g), "_cy": F.floor(F.col("vy") * g)})
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    rx, ry = F.col("vx") - F.col("x1"), F.col("vy") - F.col("y1")
    t = rx * dx + ry * dy
    on_edge = (dx * ry - dy * rx == 0) & (t > 0) & (t < dx * dx + dy * dy)
    return e.join(v, ["_cx", "_cy"]).filter(on_edge).select("_eid", "vx", "vy")


def crossing_cuts(edges: DataFrame, keys: list[str], edge_id: list[str], cells_per_degree: int = 64) -> DataFrame:
    """Where two edges of one region cross inside both: _eid, vx, vy, one row for each of the two.

    Points are snapped to a grid far finer than the input, so that an edge crossed by
    two edges along one line is cut once.
    """
    e = _in_cells(edges.select(F.struct(*keys).alias("_region"), F.struct(*edge_id).alias("_eid"), *EDGE_FIELDS), cells_per_degree)
    f = e.select("_region", "_cx", "_cy", F.col("_eid").alias("_fid"), *[F.col(c).alias(f"f{c}") for c in EDGE_FIELDS])
    x1, y1, x2, y2 = (F.col(c) for c in EDGE_FIELDS)
    u1, v1, u2, v2 = (F.col(f"f{c}") for c in EDGE_FIELDS)

    def side(ax: Column, ay: Column, bx: Column, by: Column, px: Column, py: Column) -> Column:
        return (bx - ax) * (py - ay) - (by - ay) * (px - ax)

    from_f = side(u1, v1, u2, v2, x1, y1), side(u1, v1, u2, v2, x2, y2)
    from_e = side(x1, y1, x2, y2, u1, v1), side(x1, y1, x2, y2, u2, v2)
    crossed = (F.signum(from_f[0]) * F.signum(from_f[1]) < 0) & (F.signum(from_e[0]) * F.signum(from_e[1]) < 0)
    met = e.join(f, ["_region", "_cx", "_cy"]).filter((F.col("_eid") < F.col("_fid")) & crossed)
    along = from_f[0] / (from_f[0] - from_f[1])
    fine = float(1 << 36)
    at = met.select(
        F.explode(F.array("_eid", "_fid")).alias("_eid"),
        (F.rint((x1 + along * (x2 - x1)) * fine) / fine).alias("vx"),
        (F.rint((y1 + along * (y2 - y1)) * fine) / fine).alias("vy"),
    )
    return at.distinct()


def split_edges(edges: DataFrame, cuts: DataFrame, edge_id: list[str]) -> DataFrame:
    """Split edges at the points of `cuts` (_eid, vx, vy).

    Pieces keep the edge's direction and every other column of `edges`, and get their
    place along it as `piece`.
    """
    e = edges.withColumn("_eid", F.struct(*edge_id))
    grouped = cuts.groupBy("_eid").agg(F.collect_set(F.struct("vx", "vy")).alias("_cuts"))
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")

    def placed(c: Column) -> Column:
        along = (c["vx"] - F.col("x1")) * dx + (c["vy"] - F.col("y1")) * dy
        return F.struct(along.alias("_t"), c["vx"].alias("vx"), c["vy"].alias("vy"))

    ends = [F.array(F.struct(F.lit(0.0).alias("_t"), F.col(x).alias("vx"), F.col(y).alias("vy"))) for x, y in (("x1", "y1"), ("x2", "y2"))]
    inner = F.when(F.col("_cuts").isNotNull(), F.array_sort(F.transform("_cuts", placed)))
    points = e.join(grouped, "_eid", "left").withColumn("_pts", F.concat(ends[0], F.coalesce(inner, F.array()), ends[1]))
    pts = F.col("_pts")
    pieces = F.transform(
        F.sequence(F.lit(0), F.size(pts) - 2),
        lambda i: F.struct(
            i.alias("piece"),
            pts[i]["vx"].alias("x1"),
            pts[i]["vy"].alias("y1"),
            pts[i + 1]["vx"].alias("x2"),
            pts[i + 1]["vy"].alias("y2"),
        ),
    )
    others = [c for c in edges.columns if c not in EDGE_FIELDS]
    return points.select(*others, F.inline(pieces))


def edge_vertices(edges: DataFrame) -> DataFrame:
    """Distinct edge endpoints as (vx, vy)."""
    return (
        edges.select(F.col("x1").alias("vx"), F.col("y1").alias("vy"))
        .unionByName(edges.select(F.col("x2").alias("vx"), F.col("y2").alias("vy")))
        .distinct()
    )


def canonical_edge(df: DataFrame) -> DataFrame:
    """Adds the undirected edge (ax, ay) <= (bx, by) and `dir` (+1 if x1,y1 is the a end)."""
    first = (F.col("x1") < F.col("x2")) | ((F.col("x1") == F.col("x2")) & (F.col("y1") < F.col("y2")))
    return df.withColumns(
        {
            "ax": F.when(first, F.col("x1")).otherwise(F.col("x2")),
            "ay": F.when(first, F.col("y1")).otherwise(F.col("y2")),
            "bx": F.when(first, F.col("x2")).otherwise(F.col("x1")),
            "by": F.when(first, F.col("y2")).otherwise(F.col("y1")),
            "dir": F.when(first, F.lit(1)).otherwise(F.lit(-1)),
        }
    )


def dissolve(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Edges that have polygons of their region on one side only, the region on the left.

    Edges shared inside a region meet in opposite directions and go.  For polygons
    that do not overlap this is the boundary of their union; `union_boundary` also
    handles those that do.
    """
    c = canonical_edge(edges)
    sides = c.groupBy(*keys, "ax", "ay", "bx", "by").agg(F.min("dir").alias("least"), F.max("dir").alias("most"))
    pos = F.col("most") > 0
    return sides.filter("least = most").select(
        *keys,
        F.when(pos, F.col("ax")).otherwise(F.col("bx")).alias("x1"),
        F.when(pos, F.col("ay")).otherwise(F.col("by")).alias("y1"),
        F.when(pos, F.col("bx")).otherwise(F.col("ax")).alias("x2"),
        F.when(pos, F.col("by")).otherwise(F.col("ay")).alias("y2"),
    )


def union_boundary(edges: DataFrame, keys: list[str], polygon: list[str], cells_per_degree: int = 64) -> DataFrame:
    """Boundary edges of the union of each region's polygons, overlapping ones included.

    `edges` are split wherever they meet or cross; `polygon` names the columns that
    tell polygons apart.  Of the edges that `dissolve` leaves, those inside another
    polygon of the region go.  An edge's middle decides that, and a polygon never
    covers its own edges.
    """
    own = canonical_edge(edges.select(F.struct(*keys).alias("_region"), F.struct(*polygon).alias("_polygon"), *EDGE_FIELDS))
    outline = dissolve(edges, keys)
    middles = canonical_edge(outline.withColumn("_of", F.struct(*keys))).select(
        "_of", "ax", "ay", "bx", "by", ((F.col("x1") + F.col("x2")) / 2).alias("px"), ((F.col("y1") + F.col("y2")) / 2).alias("py")
    )
    cells = region_cells(own.select("_region", "_polygon", *EDGE_FIELDS), ["_region", "_polygon"], cells_per_degree)
    inside = points_in_regions(middles, cells, ["_region", "_polygon"], cells_per_degree=cells_per_degree)
    ends = ["ax", "ay", "bx", "by"]
    covered = inside.filter("_of = _region").join(own.select("_region", "_polygon", *ends), ["_region", "_polygon", *ends], "left_anti")
    kept = canonical_edge(outline.withColumn("_region", F.struct(*keys))).join(covered.select("_region", *ends), ["_region", *ends], "left_anti")
    return kept.select(*outline.columns)


def edge_length() -> Column:
    return F.sqrt(F.pow(F.col("x2") - F.col("x1"), 2) + F.pow(F.col("y2") - F.col("y1"), 2))


def shoelace_term() -> Column:
    """Twice-halved cross term; summed over a region's boundary it is its area."""
    return (F.col("x1") * F.col("y2") - F.col("x2") * F.col("y1")) / 2.0


def boundary_measures(boundary: DataFrame, keys: list[str]) -> DataFrame:
    """Area, perimeter and edge count of each dissolved region."""
    return boundary.groupBy(*keys).agg(
        F.sum(shoelace_term()).alias("area_sq_deg"),
        F.sum(edge_length()).alias("perimeter_deg"),
        F.count(F.lit(1)).alias("n_boundary_edges"),
    )


def shared_boundaries(boundary: DataFrame, key: str) -> DataFrame:
    """Pairs of regions whose boundaries share edges, with the shared length.

    In a tiling every boundary edge has its region on the left, so an edge
    shared by two regions appears once in each direction: one pair per edge,
    never a pairing of whole groups.
    """
    c = canonical_edge(boundary).withColumn("len", edge_length())
    per_edge = c.groupBy("ax", "ay", "bx", "by").agg(
        F.min(F.when(F.col("dir") > 0, F.col(key))).alias("left"),
        F.min(F.when(F.col("dir") < 0, F.col(key))).alias("right"),
        F.first("len").alias("len"),
    )
    both = per_edge.filter(F.col("left").isNotNull() & F.col("right").isNotNull())
    return both.groupBy(
        F.least("left", "right").alias(f"{key}_a"), F.greatest("left", "right").alias(f"{key}_b")
    ).agg(F.sum("len").alias("shared_length_deg"))
