-- Distinct reports of four periods per division and offence, per division and in all,
-- each total counted by itself.
WITH reports AS (
    SELECT dr_no, area_name, crm_cd, CAST(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS day
    FROM (SELECT * FROM incidents_2010s UNION ALL SELECT * FROM incidents_2020s)
),
counts AS (
    SELECT area_name, crm_cd,
        count(DISTINCT dr_no) FILTER (day BETWEEN DATE '2024-10-04' AND DATE '2024-10-31') AS n_28d,
        count(DISTINCT dr_no) FILTER (day BETWEEN DATE '2024-09-06' AND DATE '2024-10-03') AS n_prev_28d,
        count(DISTINCT dr_no) FILTER (day BETWEEN DATE '2024-01-01' AND DATE '2024-10-31') AS n_ytd,
        count(DISTINCT dr_no) FILTER (day BETWEEN DATE '2023-01-01' AND DATE '2023-10-31') AS n_prev_ytd
    FROM reports
    WHERE day IS NOT NULL
    GROUP BY GROUPING SETS ((area_name, crm_cd), (area_name), ())
)
SELECT area_name, crm_cd, n_28d, n_prev_28d, 100.0 * (n_28d - n_prev_28d) / nullif(n_prev_28d, 0) AS change_28d_pct,
    n_ytd, n_prev_ytd, 100.0 * (n_ytd - n_prev_ytd) / nullif(n_prev_ytd, 0) AS change_ytd_pct
FROM counts
WHERE n_28d + n_prev_28d + n_ytd + n_prev_ytd > 0
