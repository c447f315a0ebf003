-- One row per block feature: properties, geometry type and measures as written.
WITH parsed AS (
    SELECT objectid, properties.comm AS comm, properties.city AS city, properties.zcta10 AS zcta10,
        properties.pop_2010 AS pop_2010, properties.housing10 AS housing10,
        json_extract_string(geometry, '$.type') AS t, geometry
    FROM census_blocks
),
shaped AS (
    SELECT *,
        CASE WHEN t = 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
             WHEN t = 'MultiPolygon' THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS mp
    FROM parsed
)
SELECT objectid, comm, city, zcta10, pop_2010, housing10,
    CASE WHEN mp IS NOT NULL THEN t END AS geom_type,
    CAST(len(mp) AS INTEGER) AS n_parts,
    CAST(list_sum([len(p) FOR p IN mp]) AS INTEGER) AS n_rings,
    CAST(list_sum([list_sum([len(r) FOR r IN p]) FOR p IN mp]) AS INTEGER) AS n_vertices,
    list_sum([
        list_sum([
            (CASE WHEN k = 1 THEN 1 ELSE -1 END) * abs(list_sum([
                p[k][i][1] * p[k][i % len(p[k]) + 1][2] - p[k][i % len(p[k]) + 1][1] * p[k][i][2]
                FOR i IN range(1, len(p[k]) + 1)]) / 2)
            FOR k IN range(1, len(p) + 1)])
        FOR p IN mp]) AS area_sq_deg
FROM shaped
