"""Strict point-in-region tests as a grid equi-join plus a crossing-parity filter.

A region is given by its directed boundary edges (see `polygons.dissolve`).
The plane is cut into square cells of 1/`cells_per_degree` degree.  For every
region and cell row, the boundary edges meeting that row are gathered, and
each cell of the row between the region's leftmost and rightmost edge gets
the edges that can lie to the right of a point in it.  A point joins the
cells table on its one cell (an equi-join; Spark broadcasts the table
where its measured size allows).  Cells that no boundary edge touches are marked whole at build
time, so their points need no test; the others are tested with the
even-odd rule along a ray towards +x:

* an edge counts when exactly one endpoint lies above the point and the
  point is on the edge's left relative to its upward direction;
* a point on any boundary edge or vertex is outside (strict containment).

Both tests are exact cross-product signs on lattice coordinates, evaluated
with built-in higher-order functions (no Python on the point side).  Each
(point, region) pair meets at most once, so no row id is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDGES_TYPE = "array<struct<x1:double,y1:double,x2:double,y2:double>>"


def _touches_box(e: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """True when segment e meets the closed box [x0, x1] x [y0, y1]: the boxes
    overlap and the box corners do not all lie strictly on one side of e."""

    def side(px: Column, py: Column) -> Column:
        return F.signum((e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"]))

    overlap = (
        (F.greatest(e["x1"], e["x2"]) >= x0)
        & (F.least(e["x1"], e["x2"]) <= x1)
        & (F.greatest(e["y1"], e["y2"]) >= y0)
        & (F.least(e["y1"], e["y2"]) <= y1)
    )
    total = side(x0, y0) + side(x1, y0) + side(x0, y1) + side(x1, y1)
    return overlap & (F.abs(total) < 4)


def region_cells(boundary: DataFrame, keys: list[str], cells_per_degree: int = 64) -> DataFrame:
    """Cells table: keys, cx, cy, full, edges.

    `full` is true for a cell that no boundary edge touches and that lies
    inside the region: every point in it is inside, with no per-point test.
    Cells no edge touches that lie outside are left out.  For the other
    cells `full` is false and `edges` holds the boundary edges that can lie
    to the right of, or through, a point of the cell.
    """
    g = float(cells_per_degree)
    # Cell boxes are widened by a hair so rounding can only add cells to the
    # exact per-point path, never wrongly mark a cell whole.
    eps = 1e-9
    e = boundary.withColumns(
        {
            "_cy": F.explode(
                F.sequence(F.floor(F.least("y1", "y2") * g), F.floor(F.greatest("y1", "y2") * g))
            ),
            "_right": F.floor(F.greatest("x1", "x2") * g),
            "_left": F.floor(F.least("x1", "x2") * g),
        }
    )
    rows = e.groupBy(*keys, "_cy").agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2", "_right")).alias("_edges"),
        F.min("_left").alias("_lo"),
        F.max("_right").alias("_hi"),
    )
    cells = rows.select(*keys, "_cy", "_edges", F.explode(F.sequence("_lo", "_hi")).alias("cx"))
    bx0 = F.col("cx") / g - eps
    bx1 = (F.col("cx") + 1) / g + eps
    by0 = F.col("_cy") / g - eps
    by1 = (F.col("_cy") + 1) / g + eps
    touched = F.exists(F.col("_edges"), lambda ed: _touches_box(ed, bx0, by0, bx1, by1))
    # An edge can only be right of, or through, a point of cell cx if its
    # right end reaches that cell.
    right = F.transform(
        F.filter(F.col("_edges"), lambda ed: ed["_right"] >= F.col("cx")),
        lambda ed: F.struct(ed["x1"].alias("x1"), ed["y1"].alias("y1"), ed["x2"].alias("x2"), ed["y2"].alias("y2")),
    )
    centre_inside = strictly_inside(F.col("edges"), (F.col("cx") + 0.5) / g, (F.col("cy") + 0.5) / g)
    marked = cells.select(*keys, "cx", F.col("_cy").alias("cy"), right.alias("edges"), touched.alias("_touched"))
    marked = marked.withColumn("full", ~F.col("_touched") & centre_inside)
    kept = marked.filter(F.col("_touched") | F.col("full"))
    return kept.select(
        *keys,
        "cx",
        "cy",
        "full",
        F.when(F.col("full"), F.array().cast(EDGES_TYPE)).otherwise(F.col("edges")).alias("edges"),
    )


def point_cell(px: Column, py: Column, cells_per_degree: int = 64) -> tuple[Column, Column]:
    g = float(cells_per_degree)
    return F.floor(px * g), F.floor(py * g)


def strictly_inside(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd test with the boundary counted as outside."""

    def cross(e: Column) -> Column:
        return (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])

    on_boundary = F.exists(
        edges,
        lambda e: (cross(e) == 0)
        & (px >= F.least(e["x1"], e["x2"]))
        & (px <= F.greatest(e["x1"], e["x2"]))
        & (py >= F.least(e["y1"], e["y2"]))
        & (py <= F.greatest(e["y1"], e["y2"])),
    )
    crossings = F.size(
        F.filter(
            edges,
            lambda e: ((e["y1"] > py) != (e["y2"] > py)) & (cross(e) * F.signum(e["y2"] - e["y1"]) > 0),
        )
    )
    return ~on_boundary & (crossings % 2 == 1)


def _prepared(points: DataFrame, cells: DataFrame, px: str, py: str, cells_per_degree: int):
    cx, cy = point_cell(F.col(px), F.col(py), cells_per_degree)
    pts = points.withColumns({"_pcx": cx, "_pcy": cy})
    side = cells.withColumnsRenamed({"cx": "_pcx", "cy": "_pcy", "edges": "_redges", "full": "_rfull"})
    cond = (
        (pts["_pcx"] == side["_pcx"])
        & (pts["_pcy"] == side["_pcy"])
        & (side["_rfull"] | strictly_inside(side["_redges"], pts[px], pts[py]))
    )
    return pts, side, cond


def points_in_regions(
    points: DataFrame,
    cells: DataFrame,
    keys: list[str],
    px: str = "px",
    py: str = "py",
    cells_per_degree: int = 64,
) -> DataFrame:
    """Pairs of point rows and the regions strictly containing them.

    Output: every column of `points` plus the region keys.  Points inside no
    region drop out; a point inside several overlapping regions appears once
    per region.
    """
    pts, side, cond = _prepared(points, cells, px, py, cells_per_degree)
    joined = pts.join(side, cond, "inner")
    return joined.select(*[pts[c] for c in points.columns], *[side[k] for k in keys])


def points_inside_any(
    points: DataFrame,
    cells: DataFrame,
    px: str = "px",
    py: str = "py",
    cells_per_degree: int = 64,
    inside: bool = True,
) -> DataFrame:
    """Point rows strictly inside at least one region (or, with inside=False, in none)."""
    pts, side, cond = _prepared(points, cells, px, py, cells_per_degree)
    joined = pts.join(side, cond, "left_semi" if inside else "left_anti")
    return joined.select(*points.columns)
