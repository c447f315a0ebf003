-- Pairs of named main-city communities whose dissolved boundaries share edges.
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
named AS (SELECT * FROM region_edges WHERE region IS NOT NULL),
shared AS (
    SELECT x1, y1, x2, y2, min(region) AS a, max(region) AS b, count(*) AS k
    FROM named GROUP BY x1, y1, x2, y2
)
SELECT a AS comm_a, b AS comm_b, sum(sqrt(pow(x2 - x1, 2) + pow(y2 - y1, 2))) AS shared_length_deg
FROM shared WHERE k = 2 AND a < b
GROUP BY a, b
