-- Getis-Ord Gi* of every map cell with reports, every cell compared with every other.
WITH points AS (
    SELECT CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN try_cast(lon AS DOUBLE) END AS lon,
        CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN try_cast(lat AS DOUBLE) END AS lat
    FROM (SELECT * FROM incidents_2010s UNION SELECT * FROM incidents_2020s)
    WHERE dr_no <> 'DR_NO'
),
cells AS (
    SELECT CAST(floor(lon * 64) AS BIGINT) AS cell_x, CAST(floor(lat * 64) AS BIGINT) AS cell_y, count(*) AS n
    FROM points WHERE lon <> 0 AND lat <> 0 GROUP BY ALL
),
study AS (SELECT count(*) AS cells, avg(n) AS m, stddev_pop(n) AS s FROM cells),
around AS (
    SELECT a.cell_x, a.cell_y, a.n, count(*) AS w, sum(b.n) AS t
    FROM cells a JOIN cells b ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
    GROUP BY ALL
)
SELECT cell_x, cell_y, n, (t - m * w) / nullif(s * sqrt((cells * w - w * w) / (cells - 1)), 0) AS z
FROM around, study
