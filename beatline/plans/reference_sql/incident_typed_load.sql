-- Both releases typed, header rows removed, repeats kept.
WITH tagged AS (
    SELECT *, '2010s' AS release FROM incidents_2010s
    UNION ALL
    SELECT *, '2020s' AS release FROM incidents_2020s
)
SELECT dr_no, release, try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS date_rptd, try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS date_occ,
    CASE WHEN regexp_full_match(trim(time_occ), '[+-]?[0-9]+') THEN TRY_CAST(trim(time_occ) AS INTEGER) END AS time_occ,
    CASE WHEN regexp_full_match(trim(area), '[+-]?[0-9]+') THEN TRY_CAST(trim(area) AS INTEGER) END AS area,
    area_name, crm_cd, crm_cd_desc,
    CASE WHEN regexp_full_match(trim(vict_age), '[+-]?[0-9]+') THEN TRY_CAST(trim(vict_age) AS INTEGER) END AS vict_age,
    vict_sex, vict_descent, status, status_desc,
    nullif(CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lat) AS DOUBLE) END, 0) AS lat, nullif(CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lon) AS DOUBLE) END, 0) AS lon
FROM tagged
    WHERE row(dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd,
        crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc,
        weapon_used_cd, weapon_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4,
        location, cross_street, lat, lon)
    IS DISTINCT FROM row('DR_NO', 'Date Rptd', 'DATE OCC', 'TIME OCC', 'AREA', 'AREA NAME',
        'Rpt Dist No', 'Part 1-2', 'Crm Cd', 'Crm Cd Desc', 'Mocodes', 'Vict Age', 'Vict Sex',
        'Vict Descent', 'Premis Cd', 'Premis Desc', 'Weapon Used Cd', 'Weapon Desc', 'Status',
        'Status Desc', 'Crm Cd 1', 'Crm Cd 2', 'Crm Cd 3', 'Crm Cd 4', 'LOCATION', 'Cross Street',
        'LAT', 'LON')
