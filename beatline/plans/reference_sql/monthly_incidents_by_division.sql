-- Monthly reports per division with empty months filled.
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
m AS (
    SELECT area_name, CAST(date_trunc('month', try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p')) AS DATE) AS month, ((status_desc IS NOT NULL AND status_desc NOT IN ('Invest Cont', 'UNK'))) AS c
    FROM clean WHERE try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
),
counts AS (SELECT area_name, month, count(*) AS n, count(*) FILTER (WHERE c) AS n_closed FROM m GROUP BY ALL),
span AS (SELECT area_name, min(month) AS lo, max(month) AS hi FROM counts GROUP BY area_name),
cal AS (
    SELECT area_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span
)
SELECT cal.area_name, cal.month, coalesce(c.n, 0) AS n, coalesce(c.n_closed, 0) AS n_closed
FROM cal LEFT JOIN counts c ON c.area_name = cal.area_name AND c.month = cal.month
