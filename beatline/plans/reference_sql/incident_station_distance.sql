-- Distance from every located report row to its own division's station.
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
stations AS (
    SELECT division, CASE WHEN regexp_full_match(trim(x), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(x) AS DOUBLE) END AS s_lon, CASE WHEN regexp_full_match(trim(y), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(y) AS DOUBLE) END AS s_lat FROM police_stations
),
pts AS (
    SELECT dr_no, release, area_name, nullif(CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lon) AS DOUBLE) END, 0) AS p_lon, nullif(CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lat) AS DOUBLE) END, 0) AS p_lat FROM rows_kept
)
SELECT p.dr_no, p.release, p.area_name, CASE WHEN s_lon IS NOT NULL AND s_lat IS NOT NULL THEN 2 * 6371.008 * asin(sqrt(least(1.0,
        pow(sin(radians(s_lat - p_lat) / 2), 2)
        + cos(radians(p_lat)) * cos(radians(s_lat)) * pow(sin(radians(s_lon - p_lon) / 2), 2)))) END AS distance_km
FROM pts p LEFT JOIN stations s ON upper(p.area_name) = s.division
WHERE p.p_lon IS NOT NULL AND p.p_lat IS NOT NULL
