-- Every division ranked within its year by closed share, ties by name.
WITH reports AS (
    SELECT * FROM incidents_2010s UNION SELECT * FROM incidents_2020s
),
rates AS (
    SELECT
        CAST(year(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS year,
        area_name,
        count(*) AS total,
        count(*) FILTER (WHERE (status_desc IS NOT NULL AND status_desc NOT IN ('Invest Cont', 'UNK'))) AS closed
    FROM reports
    WHERE try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
    GROUP BY ALL
)
SELECT year, area_name, closed * 100.0 / total AS closed_pct,
    CAST(row_number() OVER (PARTITION BY year ORDER BY closed * 100.0 / total DESC, area_name) AS INTEGER) AS rank
FROM rates
