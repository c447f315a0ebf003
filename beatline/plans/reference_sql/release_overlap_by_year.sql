-- Per report year, older-release rows found identically in the newer release.
WITH a AS (
    SELECT DISTINCT * FROM incidents_2010s WHERE row(dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd,
        crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc,
        weapon_used_cd, weapon_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4,
        location, cross_street, lat, lon)
    IS DISTINCT FROM row('DR_NO', 'Date Rptd', 'DATE OCC', 'TIME OCC', 'AREA', 'AREA NAME',
        'Rpt Dist No', 'Part 1-2', 'Crm Cd', 'Crm Cd Desc', 'Mocodes', 'Vict Age', 'Vict Sex',
        'Vict Descent', 'Premis Cd', 'Premis Desc', 'Weapon Used Cd', 'Weapon Desc', 'Status',
        'Status Desc', 'Crm Cd 1', 'Crm Cd 2', 'Crm Cd 3', 'Crm Cd 4', 'LOCATION', 'Cross Street',
        'LAT', 'LON')
),
both_rows AS (SELECT * FROM a INTERSECT SELECT * FROM incidents_2020s),
per_year AS (
    SELECT CAST(year(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS report_year, count(*) AS n_rows,
        count(*) FILTER (WHERE dr_no IN (SELECT dr_no FROM incidents_2020s)) AS n_same_report
    FROM a GROUP BY ALL
),
per_year_both AS (
    SELECT CAST(year(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS report_year, count(*) AS n_in_newer FROM both_rows GROUP BY ALL
)
SELECT p.report_year, p.n_rows, coalesce(b.n_in_newer, 0) AS n_in_newer, p.n_same_report
FROM per_year p LEFT JOIN per_year_both b ON p.report_year IS NOT DISTINCT FROM b.report_year
