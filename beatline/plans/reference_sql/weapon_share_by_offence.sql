-- Share of reports with a weapon per offence and the most common weapon.
WITH reports AS (
    SELECT * FROM incidents_2010s
    UNION
    SELECT * FROM incidents_2020s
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
totals AS (
    SELECT crm_cd, count(*) AS n, count(weapon_used_cd) AS n_weapon FROM clean GROUP BY crm_cd
),
weapon_counts AS (
    SELECT crm_cd, weapon_used_cd, count(*) AS wn
    FROM clean WHERE weapon_used_cd IS NOT NULL GROUP BY crm_cd, weapon_used_cd
),
weapons AS (
    SELECT *, row_number() OVER (PARTITION BY crm_cd ORDER BY wn DESC, weapon_used_cd) AS r FROM weapon_counts
)
SELECT t.crm_cd, t.n, t.n_weapon, t.n_weapon * 100.0 / t.n AS weapon_pct,
    w.weapon_used_cd AS top_weapon_cd, w.wn AS top_weapon_n
FROM totals t LEFT JOIN weapons w ON w.crm_cd = t.crm_cd AND w.r = 1
