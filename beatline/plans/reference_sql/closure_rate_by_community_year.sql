-- Closed share per named community and occurrence year, placed by point.
WITH reports AS (
    SELECT * FROM incidents_2010s UNION SELECT * FROM incidents_2020s
),
clean AS (
    SELECT * FROM reports
    WHERE row(dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd,
        crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc,
        weapon_used_cd, weapon_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4,
        location, cross_street, lat, lon)
    IS DISTINCT FROM row('DR_NO', 'Date Rptd', 'DATE OCC', 'TIME OCC', 'AREA', 'AREA NAME',
        'Rpt Dist No', 'Part 1-2', 'Crm Cd', 'Crm Cd Desc', 'Mocodes', 'Vict Age', 'Vict Sex',
        'Vict Descent', 'Premis Cd', 'Premis Desc', 'Weapon Used Cd', 'Weapon Desc', 'Status',
        'Status Desc', 'Crm Cd 1', 'Crm Cd 2', 'Crm Cd 3', 'Crm Cd 4', 'LOCATION', 'Cross Street',
        'LAT', 'LON')
),
pts AS (
    SELECT row_number() OVER () AS pid, * FROM (
        SELECT nullif(CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lon) AS DOUBLE) END, 0) AS px, nullif(CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lat) AS DOUBLE) END, 0) AS py, CAST(year(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS year, (status_desc IS NOT NULL AND status_desc NOT IN ('Invest Cont', 'UNK')) AS c
        FROM clean
    ) WHERE px IS NOT NULL AND py IS NOT NULL AND year IS NOT NULL
),
blocks AS (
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
boxes AS (
    SELECT region, min(least(x1, x2)) AS minx, max(greatest(x1, x2)) AS maxx,
        min(least(y1, y2)) AS miny, max(greatest(y1, y2)) AS maxy
    FROM region_edges GROUP BY region
),
cand AS (
    SELECT p.pid, p.px, p.py, b.region FROM pts p JOIN boxes b
        ON p.px BETWEEN b.minx AND b.maxx AND p.py BETWEEN b.miny AND b.maxy
        AND b.region IS NOT NULL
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
),
inside AS (
    SELECT t.region AS comm, p.* FROM tested t JOIN pts p USING (pid)
    WHERE NOT t.on_edge AND t.crossings % 2 = 1
)
SELECT comm, year, count(*) AS total, count(*) FILTER (WHERE c) AS closed,
    count(*) FILTER (WHERE c) * 100.0 / count(*) AS closed_pct
FROM inside GROUP BY ALL
