-- Reports without a point, and the point that most reports have at the same address.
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
places AS (
    SELECT DISTINCT dr_no, upper(trim(regexp_replace(location, ' +', ' ', 'g'), ' ')) AS location,
        upper(trim(regexp_replace(cross_street, ' +', ' ', 'g'), ' ')) AS cross_street,
        nullif(CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lon) AS DOUBLE) END, 0) AS x,
        nullif(CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lat) AS DOUBLE) END, 0) AS y
    FROM clean
),
pointed AS (SELECT * FROM places WHERE x IS NOT NULL AND y IS NOT NULL),
ranked AS (
    SELECT location, cross_street, x, y, count(DISTINCT dr_no) AS n,
        row_number() OVER (PARTITION BY location, cross_street ORDER BY count(DISTINCT dr_no) DESC, x, y) AS place
    FROM pointed GROUP BY location, cross_street, x, y
)
SELECT l.dr_no, l.location, l.cross_street, r.x AS lon, r.y AS lat, coalesce(r.n, 0) AS n_support
FROM (SELECT DISTINCT dr_no, location, cross_street FROM places WHERE dr_no NOT IN (SELECT dr_no FROM pointed)) l
LEFT JOIN ranked r ON r.place = 1 AND r.location IS NOT DISTINCT FROM l.location
    AND r.cross_street IS NOT DISTINCT FROM l.cross_street
