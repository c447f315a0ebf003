-- Top three divisions per occurrence year by closed share rounded to two
-- decimals before ranking; the unknown year is a group of its own.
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
    GROUP BY ALL
),
rounded AS (
    SELECT year, area_name,
        CASE WHEN year IS NULL THEN 0 ELSE round(CAST(closed AS DECIMAL(38, 10)) * 100 / total, 2) END::DOUBLE AS closed_pct
    FROM rates
),
ranked AS (
    SELECT year, area_name, closed_pct,
        CAST(row_number() OVER (PARTITION BY year ORDER BY closed_pct DESC, area_name) AS INTEGER) AS rank
    FROM rounded
)
SELECT * FROM ranked WHERE rank <= 3
