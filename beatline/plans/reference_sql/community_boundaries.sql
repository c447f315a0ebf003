-- Each main-city community dissolved: edges shared an even number of times
-- inside a community cancel; area is the sum of its distinct blocks' areas.
WITH blocks AS (
    SELECT objectid, any_value(properties.comm) AS comm, any_value(properties.city) AS city,
        any_value(geometry) AS geometry
    FROM census_blocks
    WHERE geometry IS NOT NULL AND properties.city = 'Los Angeles'
    GROUP BY objectid
),
polys AS (
    SELECT objectid, comm, city,
        CASE WHEN json_extract_string(geometry, '$.type') = 'Polygon'
             THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
             ELSE CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS mp
    FROM blocks
),
rings AS (SELECT objectid, comm, city, unnest(flatten(mp)) AS ring FROM polys),
edges AS (
    SELECT objectid, comm, city, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
    FROM rings, range(1, len(ring)) AS t(i)
),
undirected AS (
    SELECT comm,
        CASE WHEN x1 < x2 OR (x1 = x2 AND y1 < y2) THEN x1 ELSE x2 END AS ux,
        CASE WHEN x1 < x2 OR (x1 = x2 AND y1 < y2) THEN y1 ELSE y2 END AS uy,
        CASE WHEN x1 < x2 OR (x1 = x2 AND y1 < y2) THEN x2 ELSE x1 END AS vx,
        CASE WHEN x1 < x2 OR (x1 = x2 AND y1 < y2) THEN y2 ELSE y1 END AS vy
    FROM edges WHERE x1 <> x2 OR y1 <> y2
),
region_edges AS (
    SELECT comm AS region, ux AS x1, uy AS y1, vx AS x2, vy AS y2
    FROM undirected GROUP BY ALL HAVING count(*) % 2 = 1
),
ring_areas AS (
    SELECT comm, objectid, part, ring_no,
        abs(list_sum([ring[i][1] * ring[i % len(ring) + 1][2] - ring[i % len(ring) + 1][1] * ring[i][2]
                      FOR i IN range(1, len(ring) + 1)]) / 2) AS a
    FROM (
        SELECT comm, objectid, p AS part, r AS ring_no, mp[p][r] AS ring
        FROM polys, range(1, len(mp) + 1) AS t1(p), range(1, len(mp[p]) + 1) AS t2(r)
    )
),
areas AS (
    SELECT comm, sum(CASE WHEN ring_no = 1 THEN a ELSE -a END) AS area, count(DISTINCT objectid) AS n_blocks
    FROM ring_areas GROUP BY comm
),
lengths AS (
    SELECT region AS comm, sum(sqrt(pow(x2 - x1, 2) + pow(y2 - y1, 2))) AS perimeter, count(*) AS n_edges
    FROM region_edges GROUP BY region
)
SELECT a.comm, a.n_blocks, a.area AS area_sq_deg, coalesce(l.perimeter, 0) AS perimeter_deg,
    coalesce(l.n_edges, 0) AS n_boundary_edges
FROM areas a LEFT JOIN lengths l ON a.comm IS NOT DISTINCT FROM l.comm
