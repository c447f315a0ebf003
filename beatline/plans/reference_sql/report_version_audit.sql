-- Report numbers with at least two differing full-row versions.
WITH tagged AS (
    SELECT *, '2010s' AS release FROM incidents_2010s
    UNION ALL
    SELECT *, '2020s' AS release FROM incidents_2020s
),
rows_kept AS (
    SELECT * FROM tagged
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
versions AS (SELECT DISTINCT * EXCLUDE (release) FROM rows_kept),
per_report AS (
    SELECT dr_no, count(*) AS n_versions, count(DISTINCT status_desc) AS n_status
    FROM versions GROUP BY dr_no
),
rows_per_report AS (
    SELECT dr_no, count(*) AS n_rows,
        bool_or(release = '2010s') AND bool_or(release = '2020s') AS in_both
    FROM rows_kept GROUP BY dr_no
)
SELECT p.dr_no, r.n_rows, p.n_versions, p.n_status, r.in_both
FROM per_report p JOIN rows_per_report r USING (dr_no)
WHERE p.n_versions >= 2
