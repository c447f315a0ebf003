-- Cases open at each month's end per division code, from the status that every report had then.
WITH cases AS (
    SELECT dr_no, area, CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS filed,
        coalesce(status_desc NOT IN ('Invest Cont', 'UNK'), false) AS closed
    FROM (SELECT * FROM incidents_2010s UNION ALL SELECT * FROM incidents_2020s)
),
reports AS (SELECT dr_no, min(filed) AS filed, bool_or(closed) AS closed FROM cases WHERE filed IS NOT NULL GROUP BY dr_no),
areas AS (SELECT DISTINCT dr_no, area FROM cases WHERE filed IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2024-10-01', INTERVAL 1 MONTH)) AS DATE) AS month),
updates AS (
    SELECT m.month, u.dr_no, arg_max(u.status_desc NOT IN ('Invest Cont', 'UNK'), (u.arrived_at, u.update_id)) AS closed
    FROM months m JOIN status_updates u ON u.arrived_at < m.month + INTERVAL 1 MONTH
    WHERE u.status_desc IS NOT NULL GROUP BY ALL
),
left_open AS (
    SELECT m.month, r.dr_no, date_diff('day', r.filed, last_day(m.month)) AS age
    FROM months m JOIN reports r ON r.filed <= last_day(m.month)
    LEFT JOIN updates u ON u.month = m.month AND u.dr_no = r.dr_no
    WHERE NOT coalesce(u.closed, r.closed)
)
SELECT c.area, c.month, count(o.dr_no) AS n_open, count(o.dr_no) FILTER (o.age > 365) AS n_open_year
FROM (SELECT a.area, a.dr_no, m.month FROM areas a, months m) c
LEFT JOIN left_open o ON o.dr_no = c.dr_no AND o.month = c.month
GROUP BY c.area, c.month
