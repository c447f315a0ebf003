-- Located older-release reports per division and mean distance to the own station.
WITH stations AS (
    SELECT division, CASE WHEN regexp_full_match(trim(x), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(x) AS DOUBLE) END AS s_lon, CASE WHEN regexp_full_match(trim(y), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(y) AS DOUBLE) END AS s_lat FROM police_stations
),
pts AS (
    SELECT area_name, nullif(CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lon) AS DOUBLE) END, 0) AS p_lon, nullif(CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lat) AS DOUBLE) END, 0) AS p_lat FROM incidents_2010s
),
d AS (
    SELECT p.area_name, CASE WHEN s_lon IS NOT NULL AND s_lat IS NOT NULL THEN 2 * 6371.008 * asin(sqrt(least(1.0,
        pow(sin(radians(s_lat - p_lat) / 2), 2)
        + cos(radians(p_lat)) * cos(radians(s_lat)) * pow(sin(radians(s_lon - p_lon) / 2), 2)))) END AS km
    FROM pts p JOIN stations s ON upper(p.area_name) = s.division
    WHERE p.p_lon IS NOT NULL AND p.p_lat IS NOT NULL
)
SELECT area_name, avg(km) AS avg_distance_km, count(*) AS n
FROM d WHERE km IS NOT NULL
GROUP BY area_name
