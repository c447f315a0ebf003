-- The ten intersections with most reports per division, either street order.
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
named AS (
    SELECT area_name,
        regexp_replace(regexp_replace(location, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS a,
        regexp_replace(regexp_replace(cross_street, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS b,
        year(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p')) AS y
    FROM clean WHERE cross_street IS NOT NULL
),
counts AS (
    SELECT area_name, least(a, b) || ' & ' || greatest(a, b) AS intersection, count(*) AS n,
        count(DISTINCT y) AS years
    FROM named GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY area_name ORDER BY n DESC, intersection) AS INTEGER) AS rank
    FROM counts
)
SELECT area_name, rank, intersection, n, years FROM ranked WHERE rank <= 10
