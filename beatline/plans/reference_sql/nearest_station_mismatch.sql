-- Per division, reports closer to another division's station than their own
-- (brute force over every station).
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
stations AS (
    SELECT division, CASE WHEN regexp_full_match(trim(x), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(x) AS DOUBLE) END AS s_lon, CASE WHEN regexp_full_match(trim(y), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(y) AS DOUBLE) END AS s_lat FROM police_stations
),
pts AS (
    SELECT row_number() OVER () AS pid, * FROM (
        SELECT area_name, nullif(CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lon) AS DOUBLE) END, 0) AS px, nullif(CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lat) AS DOUBLE) END, 0) AS py FROM clean
    ) WHERE px IS NOT NULL AND py IS NOT NULL
),
own AS (
    SELECT p.pid, p.area_name, CASE WHEN s_lon IS NOT NULL AND s_lat IS NOT NULL THEN 2 * 6371.008 * asin(sqrt(least(1.0,
        pow(sin(radians(s_lat - py) / 2), 2)
        + cos(radians(py)) * cos(radians(s_lat)) * pow(sin(radians(s_lon - px) / 2), 2)))) END AS own_km
    FROM pts p JOIN stations s ON upper(p.area_name) = s.division
),
dist AS (
    SELECT p.pid, s.division, CASE WHEN s_lon IS NOT NULL AND s_lat IS NOT NULL THEN 2 * 6371.008 * asin(sqrt(least(1.0,
        pow(sin(radians(s_lat - py) / 2), 2)
        + cos(radians(py)) * cos(radians(s_lat)) * pow(sin(radians(s_lon - px) / 2), 2)))) END AS km
    FROM pts p, stations s WHERE s.s_lon IS NOT NULL AND s.s_lat IS NOT NULL
),
nearest AS (
    SELECT pid, arg_min(division, (km, division)) AS division, min(km) AS km FROM dist GROUP BY pid
)
SELECT o.area_name, count(*) AS n,
    count(*) FILTER (WHERE n.division <> upper(o.area_name)) AS n_mismatch,
    avg(o.own_km - n.km) AS mean_excess_km
FROM own o JOIN nearest n USING (pid)
WHERE o.own_km IS NOT NULL
GROUP BY o.area_name
