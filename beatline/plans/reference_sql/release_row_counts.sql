-- Row counts of the releases, their overlap, headers and distinct rows.
WITH a AS (SELECT DISTINCT * FROM incidents_2010s),
b AS (SELECT DISTINCT * FROM incidents_2020s),
u AS (SELECT * FROM incidents_2010s UNION SELECT * FROM incidents_2020s),
h AS (
    SELECT * FROM incidents_2010s UNION ALL SELECT * FROM incidents_2020s
)
SELECT 'rows_2010s' AS measure, (SELECT count(*) FROM incidents_2010s) AS n
UNION ALL SELECT 'rows_2020s', (SELECT count(*) FROM incidents_2020s)
UNION ALL SELECT 'rows_all', (SELECT count(*) FROM h)
UNION ALL SELECT 'header_rows', (SELECT count(*) FROM h WHERE NOT (row(dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd,
        crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc,
        weapon_used_cd, weapon_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4,
        location, cross_street, lat, lon)
    IS DISTINCT FROM row('DR_NO', 'Date Rptd', 'DATE OCC', 'TIME OCC', 'AREA', 'AREA NAME',
        'Rpt Dist No', 'Part 1-2', 'Crm Cd', 'Crm Cd Desc', 'Mocodes', 'Vict Age', 'Vict Sex',
        'Vict Descent', 'Premis Cd', 'Premis Desc', 'Weapon Used Cd', 'Weapon Desc', 'Status',
        'Status Desc', 'Crm Cd 1', 'Crm Cd 2', 'Crm Cd 3', 'Crm Cd 4', 'LOCATION', 'Cross Street',
        'LAT', 'LON')))
UNION ALL SELECT 'distinct_rows', (SELECT count(*) FROM u)
UNION ALL SELECT 'distinct_reports', (SELECT count(DISTINCT dr_no) FROM u WHERE row(dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd,
        crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc,
        weapon_used_cd, weapon_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4,
        location, cross_street, lat, lon)
    IS DISTINCT FROM row('DR_NO', 'Date Rptd', 'DATE OCC', 'TIME OCC', 'AREA', 'AREA NAME',
        'Rpt Dist No', 'Part 1-2', 'Crm Cd', 'Crm Cd Desc', 'Mocodes', 'Vict Age', 'Vict Sex',
        'Vict Descent', 'Premis Cd', 'Premis Desc', 'Weapon Used Cd', 'Weapon Desc', 'Status',
        'Status Desc', 'Crm Cd 1', 'Crm Cd 2', 'Crm Cd 3', 'Crm Cd 4', 'LOCATION', 'Cross Street',
        'LAT', 'LON'))
UNION ALL SELECT 'in_both', (SELECT count(*) FROM (SELECT * FROM a INTERSECT SELECT * FROM b))
