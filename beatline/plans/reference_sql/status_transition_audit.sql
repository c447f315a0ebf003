-- Reports per division that moved between two statuses from the older release to
-- the newer one or its updates.  A status the report had before is no move.
WITH older AS (
    SELECT DISTINCT dr_no, area_name, status_desc AS from_status FROM incidents_2010s
    WHERE status_desc IS NOT NULL AND dr_no <> 'DR_NO'
),
newer AS (
    SELECT dr_no, status_desc AS to_status FROM incidents_2020s WHERE status_desc IS NOT NULL AND dr_no <> 'DR_NO'
    UNION
    SELECT dr_no, status_desc FROM status_updates WHERE status_desc IS NOT NULL
)
SELECT o.area_name, o.from_status, n.to_status, count(DISTINCT o.dr_no) AS n_reports
FROM older o JOIN newer n USING (dr_no)
WHERE NOT EXISTS (SELECT 1 FROM older k WHERE k.dr_no = o.dr_no AND k.from_status = n.to_status)
GROUP BY ALL
