-- Victim descent counts for 2015 reports inside the union of the three
-- richest and of the three poorest communities by income per capita.
WITH zips AS (
    SELECT zip_code, community,
        CASE WHEN regexp_full_match(replace(replace(estimated_median_income, '$', ''), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(replace(replace(estimated_median_income, '$', ''), ',', '') AS DOUBLE) END AS income
    FROM zip_income
),
pairs AS (
    SELECT b.properties.comm AS comm, b.properties.pop_2010 AS pop, b.properties.housing10 AS housing, z.income
    FROM census_blocks b JOIN zips z ON b.properties.zcta10 = z.zip_code
),
profile AS (
    SELECT comm, sum(pop) AS population, sum(housing) AS households, avg(income) AS avg_income
    FROM pairs GROUP BY comm
),
ipc AS (
    SELECT comm, households * avg_income / population AS income_per_capita
    FROM profile WHERE population > 0 AND avg_income IS NOT NULL AND comm IS NOT NULL
),
ranked AS (
    SELECT 'highest' AS tier, CAST(row_number() OVER (ORDER BY income_per_capita DESC, comm) AS INTEGER) AS position,
        comm, income_per_capita FROM ipc
    UNION ALL
    SELECT 'lowest', CAST(row_number() OVER (ORDER BY income_per_capita ASC, comm) AS INTEGER),
        comm, income_per_capita FROM ipc
),
tiers AS (SELECT tier, comm FROM ranked WHERE position <= 3),
pts AS (
    SELECT row_number() OVER () AS pid, vict_descent, px, py FROM (
        SELECT vict_descent, nullif(CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lon) AS DOUBLE) END, 0) AS px, nullif(CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lat) AS DOUBLE) END, 0) AS py
        FROM incidents_2010s WHERE contains(date_occ, '2015') AND vict_descent IS NOT NULL
    ) WHERE px IS NOT NULL AND py IS NOT NULL
),
blocks AS (
    SELECT objectid, any_value(properties.comm) AS block_comm, any_value(properties.city) AS city,
        any_value(geometry) AS geometry
    FROM census_blocks
    WHERE geometry IS NOT NULL AND properties.city = 'Los Angeles'
    GROUP BY objectid
),
members AS (
    SELECT b.*, t.tier AS comm FROM blocks b JOIN tiers t ON t.comm = b.block_comm
),
polys AS (
    SELECT objectid, comm, city,
        CASE WHEN json_extract_string(geometry, '$.type') = 'Polygon'
             THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
             ELSE CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS mp
    FROM members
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
boxes AS (
    SELECT region, min(least(x1, x2)) AS minx, max(greatest(x1, x2)) AS maxx,
        min(least(y1, y2)) AS miny, max(greatest(y1, y2)) AS maxy
    FROM region_edges GROUP BY region
),
cand AS (
    SELECT p.pid, p.px, p.py, b.region FROM pts p JOIN boxes b
        ON p.px BETWEEN b.minx AND b.maxx AND p.py BETWEEN b.miny AND b.maxy
),
tested AS (
    SELECT c.pid, c.region,
        bool_or((e.x2 - e.x1) * (c.py - e.y1) - (e.y2 - e.y1) * (c.px - e.x1) = 0
            AND c.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
            AND c.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge,
        sum(CASE WHEN (e.y1 > c.py) <> (e.y2 > c.py)
                  AND ((e.x2 - e.x1) * (c.py - e.y1) - (e.y2 - e.y1) * (c.px - e.x1)) * sign(e.y2 - e.y1) > 0
             THEN 1 ELSE 0 END) AS crossings
    FROM cand c JOIN region_edges e ON e.region IS NOT DISTINCT FROM c.region
    GROUP BY c.pid, c.region
)
SELECT t.region AS tier, d.vict_descent_full, count(*) AS n_victims
FROM tested t JOIN pts p USING (pid) LEFT JOIN descent_codes d ON d.vict_descent = p.vict_descent
WHERE NOT t.on_edge AND t.crossings % 2 = 1
GROUP BY ALL
