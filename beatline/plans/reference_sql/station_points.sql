-- Police stations with numeric coordinates.
SELECT fid, division, CASE WHEN regexp_full_match(trim(x), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(x) AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(trim(y), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(y) AS DOUBLE) END AS lat FROM police_stations
