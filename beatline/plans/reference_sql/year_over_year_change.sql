-- Report count per division and year beside the previous year's count.
WITH reports AS (
    SELECT * FROM incidents_2010s
    UNION
    SELECT * FROM incidents_2020s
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
counts AS (
    SELECT area_name, CAST(year(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS year, count(*) AS n
    FROM clean WHERE try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL GROUP BY ALL
)
SELECT c.area_name, c.year, c.n, coalesce(p.n, 0) AS prev_n,
    CASE WHEN coalesce(p.n, 0) > 0 THEN (c.n - p.n) * 100.0 / p.n END AS change_pct
FROM counts c LEFT JOIN counts p ON p.area_name = c.area_name AND p.year = c.year - 1
