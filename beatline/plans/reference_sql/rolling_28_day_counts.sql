-- Daily reports per division with the trailing 28-day count.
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
daily AS (
    SELECT area_name, CAST(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS day, count(*) AS n_day
    FROM clean WHERE try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL GROUP BY ALL
)
SELECT area_name, day, n_day,
    sum(n_day) OVER (PARTITION BY area_name ORDER BY day RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS n_28d
FROM daily
