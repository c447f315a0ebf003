"""Polygon dissolving and strict point-in-region placement.

Small polygons below are made up for the tests; coordinates lie on a binary
lattice so every on-edge decision is exact.
"""

from __future__ import annotations

import glob
import json
import math
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from beatline.operators.containment import points_in_regions, points_inside_any, region_cells
from beatline.operators import graph
from beatline.operators.graph import connected_components
from beatline.operators.polygons import boundary_measures, shared_boundaries
from beatline.plans import geography, questions
from beatline.plans.geography import region_boundary, region_polygons

BLOCK_SCHEMA = "objectid bigint, comm string, city string, polygons array<array<array<array<double>>>>"


def square(x, y, s=1.0, ccw=True):
    x, y, s = float(x), float(y), float(s)
    ring = [[x, y], [x + s, y], [x + s, y + s], [x, y + s], [x, y]]
    return ring if ccw else ring[::-1]


def blocks_df(spark, rows):
    return spark.createDataFrame(rows, BLOCK_SCHEMA)


def regions(spark, rows, key="comm"):
    b = blocks_df(spark, rows)
    return region_boundary(b, [key])


def measures(spark, rows, key="comm"):
    return {r[key]: r for r in boundary_measures(regions(spark, rows, key), [key]).collect()}


def test_two_squares_dissolve_into_a_rectangle(spark):
    m = measures(spark, [(1, "a", "c", [[square(0, 0)]]), (2, "a", "c", [[square(1, 0, ccw=False)]])])
    assert m["a"]["area_sq_deg"] == pytest.approx(2.0)
    assert m["a"]["perimeter_deg"] == pytest.approx(6.0)
    assert m["a"]["n_boundary_edges"] == 6


def test_t_junction_is_split_so_the_seam_cancels(spark):
    # A 2x2 square beside two 1x1 squares: the big square's right edge holds
    # the small squares' shared vertex (1 unit up) in its middle.
    rows = [
        (1, "a", "c", [[square(0, 0, 2.0)]]),
        (2, "a", "c", [[square(2, 0)]]),
        (3, "a", "c", [[square(2, 1)]]),
    ]
    m = measures(spark, rows)
    assert m["a"]["area_sq_deg"] == pytest.approx(6.0)
    assert m["a"]["perimeter_deg"] == pytest.approx(10.0)


def test_overlapping_squares_count_their_common_area_once(spark):
    rows = [(1, "a", "c", [[square(0, 0, 2.0)]]), (2, "a", "c", [[square(1, 1, 2.0, ccw=False)]])]
    m = measures(spark, rows)["a"]
    assert (m.area_sq_deg, m.perimeter_deg, m.n_boundary_edges) == (7.0, 12.0, 8)
    pts = [(1, 1.5, 1.5), (2, 1.0, 1.5), (3, 2.0, 1.0), (4, 0.5, 2.5), (5, 2.5, 2.5)]
    assert _placed(spark, rows, pts) == [(1, "a"), (2, "a"), (5, "a")]


rectangles = st.lists(st.tuples(*[st.integers(0, 5)] * 2, *[st.integers(1, 4)] * 2), min_size=1, max_size=5)


def _box(x, y, w, h):
    return [[float(a), float(b)] for a, b in ((x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y))]


@settings(max_examples=4, deadline=None)
@given(boxes=rectangles)
def test_union_of_any_rectangles(spark, boxes):
    covered = {(i, j) for x, y, w, h in boxes for i in range(x, x + w) for j in range(y, y + h)}
    sides = sum((i + a, j + b) not in covered for i, j in covered for a, b in ((0, 1), (1, 0), (0, -1), (-1, 0)))
    rows = [(n, "a", "c", [[_box(*b)]]) for n, b in enumerate(boxes)]
    boundary = regions(spark, rows).persist()
    m = boundary_measures(boundary, ["comm"]).first()
    assert (m.area_sq_deg, m.perimeter_deg) == (len(covered), sides)
    polygons = json.loads(region_polygons(boundary, ["comm"]).first().geometry)["coordinates"]
    assert sum(_ring_area(r) for p in polygons for r in p) == len(covered)
    assert all(_ring_area(p[0]) > 0 and all(_ring_area(r) < 0 for r in p[1:]) for p in polygons)
    boundary.unpersist()


def _ring_area(ring):
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:])) / 2


def test_slanted_edges_that_cross(spark):
    # Two triangles that make a six-pointed star around a common hexagon.
    up, down = [[0.0, 0.0], [6.0, 0.0], [3.0, 6.0]], [[0.0, 4.0], [3.0, -2.0], [6.0, 4.0]]
    m = measures(spark, [(1, "a", "c", [[up]]), (2, "a", "c", [[down]])])["a"]
    assert m.area_sq_deg == pytest.approx(24.0) and m.n_boundary_edges == 12


def test_regions_as_polygons(spark):
    outer, hole = square(0, 0, 4.0), square(1, 1, 1.0)
    rows = [
        (1, "a", "c", [[outer, hole]]),
        (2, "a", "c", [[square(4, 4)]]),  # touches the first at a corner
        (3, None, "c", [[square(9, 9, 3.0), square(9, 9)]]),  # the hole touches the outer ring
    ]
    got = {r.comm: json.loads(r.geometry) for r in region_polygons(regions(spark, rows), ["comm"]).collect()}
    assert sorted((len(p), _ring_area(p[0])) for p in got["a"]["coordinates"]) == [(1, 1.0), (2, 16.0)]
    assert {g["type"] for g in got.values()} == {"MultiPolygon"}
    assert sum(_ring_area(r) for p in got[None]["coordinates"] for r in p) == 8.0


def test_community_polygons_have_the_measured_areas(spark, sf001):
    areas = {r.comm: r.area_sq_deg for r in geography.community_boundaries(spark, sf001).collect()}
    got = {r.comm: json.loads(r.geometry)["coordinates"] for r in geography.community_polygons(spark, sf001).collect()}
    assert set(got) == set(areas)
    for comm, polygons in got.items():
        assert sum(_ring_area(r) for p in polygons for r in p) == pytest.approx(areas[comm])


def test_map_layer_is_one_valid_collection(spark, sf001, scratch_dir):
    layer = {r.comm: r for r in geography.community_map_layer(spark, sf001, scratch_dir).collect()}
    geography.community_map_layer(spark, sf001, scratch_dir)
    (path,) = glob.glob(f"{scratch_dir}/layer-*/part-*")
    with open(path) as file:
        collection = json.load(file)
    features = {f["properties"]["comm"]: f["geometry"] for f in collection["features"]}
    assert collection["type"] == "FeatureCollection" and len(collection["features"]) == len(layer) == len(features)
    for comm, geometry in features.items():
        polygons = geometry["coordinates"]
        assert geometry == json.loads(layer[comm].geometry)
        assert (layer[comm].n_polygons, layer[comm].n_holes) == (len(polygons), sum(len(p) - 1 for p in polygons))
        for ring in (r for p in polygons for r in p):
            assert ring[0] == ring[-1] and len({tuple(point) for point in ring}) == len(ring) - 1


def test_hole_filled_by_an_island_of_another_region(spark):
    outer = square(0, 0, 4.0)
    hole = square(1, 1, 2.0, ccw=True)  # holes may run either way
    rows = [(1, "a", "c", [[outer, hole]]), (2, "b", "c", [[square(1, 1, 2.0)]])]
    m = measures(spark, rows)
    assert m["a"]["area_sq_deg"] == pytest.approx(12.0)
    assert m["a"]["perimeter_deg"] == pytest.approx(24.0)
    assert m["b"]["area_sq_deg"] == pytest.approx(4.0)
    adj = shared_boundaries(regions(spark, rows), "comm").collect()
    assert [(r.comm_a, r.comm_b, r.shared_length_deg) for r in adj] == [("a", "b", 8.0)]


def _placed(spark, rows, pts, key="comm", cells_per_degree=1):
    cells = region_cells(regions(spark, rows, key), [key], cells_per_degree)
    p = spark.createDataFrame(pts, "pid int, px double, py double")
    out = points_in_regions(p, cells, [key], cells_per_degree=cells_per_degree).collect()
    return sorted((r.pid, r[key]) for r in out)


def test_strict_containment_edges_vertices_holes(spark):
    outer = square(0, 0, 4.0)
    hole = square(1, 1, 1.0, ccw=False)
    rows = [
        (1, "a", "c", [[outer, hole]]),
        (2, "a", "c", [[square(4, 0, 4.0)]]),
        (3, "b", "c", [[square(1, 1, 1.0)]]),
    ]
    pts = [
        (1, 0.5, 0.5),  # inside a
        (2, 4.0, 2.0),  # on the edge shared by a's two blocks: inside a
        (3, 8.0, 2.0),  # on a's outer boundary: outside
        (4, 1.5, 1.5),  # in a's hole, inside b
        (5, 1.0, 1.5),  # on the hole boundary: outside both
        (6, 4.0, 4.0),  # vertex on the outer boundary: outside
        (7, 9.0, 1.0),  # beyond everything
        (8, 0.0, 0.0),  # corner
        (9, 7.5, 3.75),  # inside the second block
    ]
    for g in (1, 2, 64):
        assert _placed(spark, rows, pts, cells_per_degree=g) == [(1, "a"), (2, "a"), (4, "b"), (9, "a")]


def test_points_inside_any_and_outside(spark):
    rows = [(1, "a", "c", [[square(0, 0, 2.0)]])]
    cells = region_cells(regions(spark, rows), ["comm"], 4)
    p = spark.createDataFrame([(1, 1.0, 1.0), (2, 2.0, 1.0), (3, 3.0, 1.0)], "pid int, px double, py double")
    inside = sorted(r.pid for r in points_inside_any(p, cells, cells_per_degree=4).collect())
    outside = sorted(r.pid for r in points_inside_any(p, cells, cells_per_degree=4, inside=False).collect())
    assert inside == [1] and outside == [2, 3]


@settings(max_examples=15, deadline=None)
@given(start=st.integers(0, 3), ccw=st.booleans())
def test_ring_direction_and_start_do_not_matter(spark, start, ccw):
    ring = square(0, 0, 2.0, ccw)[:-1]
    ring = ring[start:] + ring[:start]
    ring = ring + [ring[0]]
    got = _placed(spark, [(1, "a", "c", [[ring]])], [(1, 1.0, 1.0), (2, 2.0, 1.0), (3, 0.5, 1.99)])
    assert got == [(1, "a"), (3, "a")]


def test_connected_components_chain_and_isolated(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdefg"], "node string")
    edges = spark.createDataFrame([("a", "b"), ("c", "b"), ("d", "c"), ("f", "g")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "f", "g": "f"}


def test_small_graphs_are_joined_without_moving_tables(spark, scratch_dir):
    edges = spark.createDataFrame([(n, n + 1) for n in range(50)], "src long, dst long")
    edges.write.parquet(f"{scratch_dir}/edges")
    edges.toDF("node", "into").write.parquet(f"{scratch_dir}/joined")
    left, joined = (spark.read.parquet(f"{scratch_dir}/{name}").coalesce(1) for name in ("edges", "joined"))
    for steps in (graph._contracted(left, joined, 1), graph._put_together([joined] * 5, 1)):
        assert "Exchange" not in steps._jdf.queryExecution().executedPlan().toString()
    assert {r.node: r["into"] for r in graph._put_together([joined] * 5, 1).collect()}[0] == 5


# --- brute force on the real block tables -------------------------------------


def _exact_inside(px, py, rings):
    """Even-odd over all rings with the boundary outside (brute force)."""
    inside = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
            if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                return False
            if (y1 > py) != (y2 > py) and cross * (1 if y2 > y1 else -1) > 0:
                inside = not inside
    return inside


def _load_blocks(path):
    import pyarrow.parquet as pq

    t = pq.read_table(path).to_pylist()
    seen, out = set(), []
    for r in t:
        if r["objectid"] in seen or r["geometry"] is None:
            continue
        seen.add(r["objectid"])
        g = json.loads(r["geometry"])
        polys = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
        out.append((r["objectid"], r["properties"], polys))
    return out


def _in_union(px, py, blocks, eps=1e-7):
    """Strictly inside a union of blocks: every probe on a tiny circle around
    the point lies strictly inside some block (brute force)."""
    probes = [(px + eps * math.cos(a), py + eps * math.sin(a)) for a in [i * math.pi / 8 + 0.1 for i in range(16)]]
    return all(any(_exact_inside(qx, qy, rings) for rings in blocks) for qx, qy in probes)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sf_tiny(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


def test_incidents_per_block_matches_brute_force(spark, sf_tiny):
    import pyarrow.parquet as pq

    blocks = _load_blocks(os.path.join(sf_tiny, "census_blocks.parquet"))
    rows = set()
    for t in ("incidents_2010s", "incidents_2020s"):
        for r in pq.read_table(os.path.join(sf_tiny, f"{t}.parquet")).to_pylist():
            rows.add(tuple(sorted(r.items(), key=lambda kv: kv[0])))
    want = {}
    for row in rows:
        r = dict(row)
        if r["dr_no"] == "DR_NO":
            continue
        try:
            px, py = float(r["lon"].strip()), float(r["lat"].strip())
        except (AttributeError, ValueError):
            continue
        if px == 0 or py == 0:
            continue
        # A block is the union of its parts: a point on an edge shared by two
        # of its own parts is inside it.
        hits = [
            oid
            for oid, _, polys in blocks
            if _exact_inside(px, py, [ring for p in polys for ring in p]) or (len(polys) > 1 and _in_union(px, py, polys))
        ]
        assert len(hits) <= 1
        for oid in hits:
            want[oid] = want.get(oid, 0) + 1
    got = {r.objectid: r.n for r in geography.incidents_per_block(spark, sf_tiny).collect()}
    assert got == want


def test_community_incident_counts_match_brute_force(spark, sf_tiny):
    import pyarrow.parquet as pq

    la = [b for b in _load_blocks(os.path.join(sf_tiny, "census_blocks.parquet")) if b[1]["city"] == "Los Angeles"]
    boxes = []
    for _, props, polys in la:
        rings = [ring for poly in polys for ring in poly]
        xs = [v[0] for ring in rings for v in ring]
        ys = [v[1] for ring in rings for v in ring]
        boxes.append((props["comm"], rings, min(xs), max(xs), min(ys), max(ys)))
    want = {}
    for r in pq.read_table(os.path.join(sf_tiny, "incidents_2010s.parquet")).to_pylist():
        if r["date_occ"] is None or "2010" not in r["date_occ"]:
            continue
        try:
            px, py = float(r["lon"].strip()), float(r["lat"].strip())
        except (AttributeError, ValueError):
            continue
        if px == 0 or py == 0:
            continue
        near = {}
        for comm, rings, x0, x1, y0, y1 in boxes:
            if x0 - 1e-6 <= px <= x1 + 1e-6 and y0 - 1e-6 <= py <= y1 + 1e-6:
                near.setdefault(comm, []).append(rings)
        for comm, members in near.items():
            if _in_union(px, py, members):
                want[comm] = want.get(comm, 0) + 1
    got = {r.comm: r.n_cases for r in questions.community_incident_counts(spark, sf_tiny).collect()}
    assert got == want


def test_city_area_equals_sum_of_block_areas(spark, sf_tiny):
    row = geography.city_outline(spark, sf_tiny).collect()[0]
    blocks = geography.block_feature_load(spark, sf_tiny)
    la = blocks.filter((F.col("city") == "Los Angeles") & F.col("geom_type").isNotNull()).dropDuplicates(["objectid"])
    total = la.agg(F.sum("area_sq_deg")).collect()[0][0]
    assert row.area_sq_deg == pytest.approx(total, rel=1e-12)
    assert row.n_blocks == la.count()
    assert row.n_holes >= 0


def test_city_holes_counted_on_made_up_tiles(spark, monkeypatch):
    # A ring of eight unit squares around an empty centre, plus a square with
    # an island hole: two holes in total.
    ring = [square(x, y) for x in range(3) for y in range(3) if (x, y) != (1, 1)]
    rows = [(i + 1, "a", "Los Angeles", [[sq]]) for i, sq in enumerate(ring)]
    rows.append((20, "b", "Los Angeles", [[square(10, 10, 4.0), square(11, 11, 2.0)]]))
    rows.append((21, "c", "Elsewhere", [[square(11, 11, 2.0)]]))
    df = blocks_df(spark, rows)
    monkeypatch.setattr(geography, "block_features", lambda spark, sf_dir: df)
    row = geography.city_outline(spark, "unused").collect()[0]
    assert row.n_holes == 2
    assert row.area_sq_deg == pytest.approx(8.0 + 12.0)
    assert row.perimeter_deg == pytest.approx(12.0 + 4.0 + 16.0 + 8.0)


@pytest.mark.parametrize(
    ("polygons", "holes"),
    [
        ([[[square(0, 0)], [square(5, 5)]]], 0),  # one block of two separate parts
        # A hole that touches its outer ring in one vertex.
        ([[[square(0, 0, 4.0), [[0.0, 0.0], [1.0, 2.0], [2.0, 1.0], [0.0, 0.0]]]]], 1),
    ],
)
def test_city_holes_of_odd_shapes(spark, monkeypatch, polygons, holes):
    df = blocks_df(spark, [(i, "a", "Los Angeles", p) for i, p in enumerate(polygons)])
    monkeypatch.setattr(geography, "block_features", lambda spark, sf_dir: df)
    assert geography.city_outline(spark, "unused").first().n_holes == holes


def test_boundary_drift_accounts_for_every_placed_report(spark, sf_tiny):
    drift = geography.division_boundary_drift(spark, sf_tiny).collect()
    outside = geography.incidents_outside_city(spark, sf_tiny).collect()
    placed = {r.area_name: r.n_located - r.n_outside for r in outside}
    # Reports inside the NULL community are outside every named one.
    null_comm = {
        r.area_name: r.n
        for r in geography.points_in_regions(
            geography.located_reports(spark, sf_tiny).select("area_name", "px", "py"),
            geography.community_cells(geography.block_features(spark, sf_tiny)).filter(F.col("comm").isNull()),
            ["comm"],
        )
        .groupBy("area_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    for r in drift:
        assert r.n_placed == placed[r.area_name] - null_comm.get(r.area_name, 0)
        assert 0 <= r.n_elsewhere <= r.n_placed


def test_block_measures_match_brute_force(spark, sf_tiny):
    import pyarrow.parquet as pq

    want = {}
    for r in pq.read_table(os.path.join(sf_tiny, "census_blocks.parquet")).to_pylist():
        if r["geometry"] is None:
            want.setdefault(r["objectid"], (None, None, None, None, None))
            continue
        g = json.loads(r["geometry"])
        polys = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
        area = 0.0
        for p in polys:
            for k, ring in enumerate(p):
                n = len(ring)
                a = abs(sum(ring[i][0] * ring[(i + 1) % n][1] - ring[(i + 1) % n][0] * ring[i][1] for i in range(n)) / 2)
                area += a if k == 0 else -a
        want[r["objectid"]] = (
            g["type"],
            len(polys),
            sum(len(p) for p in polys),
            sum(len(ring) for p in polys for ring in p),
            area,
        )
    got = geography.block_feature_load(spark, sf_tiny).collect()
    assert len(got) == pq.read_metadata(os.path.join(sf_tiny, "census_blocks.parquet")).num_rows
    for r in got:
        t, parts, rings, verts, area = want[r.objectid]
        assert (r.geom_type, r.n_parts, r.n_rings, r.n_vertices) == (t, parts, rings, verts)
        assert (r.area_sq_deg is None and area is None) or r.area_sq_deg == pytest.approx(area, abs=1e-15)


def _grid_holes(cells: set[tuple[int, int]], n: int) -> int:
    """Bounded pieces of the complement of a union of unit squares (flood fill).

    Empty squares connect through edges; filled squares touching only at a
    corner still separate the empty squares around that corner.
    """
    seen: set[tuple[int, int]] = set()
    holes = 0
    for start in [(x, y) for x in range(-1, n + 1) for y in range(-1, n + 1)]:
        if start in cells or start in seen:
            continue
        stack, bounded = [start], True
        seen.add(start)
        while stack:
            x, y = stack.pop()
            if x in (-1, n) or y in (-1, n):
                bounded = False
            for q in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
                if -1 <= q[0] <= n and -1 <= q[1] <= n and q not in cells and q not in seen:
                    seen.add(q)
                    stack.append(q)
        holes += bounded
    return holes


@settings(max_examples=4, deadline=None)
@given(st.sets(st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=16))
def test_city_holes_match_flood_fill(spark, cells):
    # Made-up tiles: unit squares of one city on a 4 x 4 grid.
    rows = [(i + 1, "a", "Los Angeles", [[square(x, y, ccw=(x + y) % 2 == 0)]]) for i, (x, y) in enumerate(sorted(cells))]
    df = blocks_df(spark, rows)
    original = geography.block_features
    geography.block_features = lambda spark, sf_dir: df
    try:
        row = geography.city_outline(spark, "unused").collect()[0]
    finally:
        geography.block_features = original
    assert row.n_holes == _grid_holes(set(cells), 4)
    assert row.area_sq_deg == pytest.approx(float(len(cells)))
    assert row.n_blocks == len(cells)
