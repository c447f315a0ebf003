-- The earliest closing update of each report, and the days since it was first filed.
WITH closing AS (
    SELECT dr_no, area_name, status_desc, arrived_at,
        row_number() OVER (PARTITION BY dr_no ORDER BY arrived_at, update_id) AS place
    FROM status_updates WHERE status_desc NOT IN ('Invest Cont', 'UNK')
),
filed AS (
    SELECT dr_no, min(CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE)) AS day
    FROM (SELECT * FROM incidents_2010s UNION ALL SELECT * FROM incidents_2020s) GROUP BY dr_no
)
SELECT c.dr_no, c.area_name, c.status_desc, c.arrived_at AS closed_at, date_diff('day', f.day, CAST(c.arrived_at AS DATE)) AS days_open
FROM closing c LEFT JOIN filed f USING (dr_no)
WHERE c.place = 1
