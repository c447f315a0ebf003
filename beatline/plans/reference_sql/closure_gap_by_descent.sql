-- Closed cases per descent label against the closed share of each report's offence and division.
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
judged AS (
    SELECT vict_descent, closed, avg(closed) OVER (PARTITION BY crm_cd, area) AS expected
    FROM (
        SELECT *, CASE WHEN status_desc NOT IN ('Invest Cont', 'UNK') THEN 1 ELSE 0 END AS closed
        FROM clean WHERE vict_descent IS NOT NULL
    )
)
SELECT d.vict_descent_full, count(*) AS n, CAST(sum(closed) AS BIGINT) AS n_closed, sum(expected) AS expected_closed,
    CASE WHEN sum(expected) <> 0 THEN sum(closed) / sum(expected) END AS closure_ratio
FROM judged j LEFT JOIN descent_codes d ON j.vict_descent = d.vict_descent
GROUP BY d.vict_descent_full
