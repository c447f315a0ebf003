"""Linking the boundary edges of one region into polygons with holes."""

from __future__ import annotations

import math
from collections import defaultdict

Point = tuple[float, float]


def _turn(a: Point, b: Point, c: Point) -> float:
    """Clockwise angle at b from the way back to a to the way on to c, above 0."""
    back, on = math.atan2(a[1] - b[1], a[0] - b[0]), math.atan2(c[1] - b[1], c[0] - b[0])
    return (back - on) % (2 * math.pi) or 2 * math.pi


def link_rings(edges: list[tuple[float, float, float, float]]) -> list[list[Point]]:
    """Closed rings of edges that have their region on the left.

    Where several edges leave a point, the walk keeps to the same part of the region.
    A ring that passes a point twice is cut there into two.
    """
    leaving: dict[Point, list[Point]] = defaultdict(list)
    for x1, y1, x2, y2 in sorted(edges):
        leaving[x1, y1].append((x2, y2))
    rings = []
    for start in list(leaving):
        while leaving[start]:
            path, place = [start, leaving[start].pop()], {start: 0}
            while path:
                last = path[-1]
                if last in place:
                    at = place[last]
                    rings.append(path[at:])
                    for point in path[at + 1 : -1]:
                        del place[point]
                    path = path[: at + 1]
                    if at == 0:
                        break
                else:
                    place[last] = len(path) - 1
                ways = leaving[last]
                onward = min(ways, key=lambda p: _turn(path[-2], last, p))
                ways.remove(onward)
                path.append(onward)
    return rings


def ring_area(ring: list[Point]) -> float:
    """Area of a closed ring, above 0 if it runs counter-clockwise."""
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:])) / 2


def _holds(ring: list[Point], x: float, y: float) -> bool:
    """Whether a point that is not on the ring lies inside it."""
    right = [
        (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1]) + a[0] > x for a, b in zip(ring, ring[1:]) if (a[1] > y) != (b[1] > y)
    ]
    return sum(right) % 2 == 1


def link_polygons(edges: list[tuple[float, float, float, float]]) -> list[list[list[Point]]]:
    """Polygons, each an outer ring followed by its holes."""
    rings = link_rings(edges)
    outer = sorted((r for r in rings if ring_area(r) > 0), key=ring_area)
    polygons = [[r] for r in outer]
    for hole in (r for r in rings if ring_area(r) < 0):
        # A point just beside the middle of an edge, on the region's side of it.
        (x1, y1), (x2, y2) = hole[0], hole[1]
        x, y = (x1 + x2) / 2 - (y2 - y1) * 1e-6, (y1 + y2) / 2 + (x2 - x1) * 1e-6
        next(p for p in polygons if _holds(p[0], x, y)).append(hole)
    return polygons
