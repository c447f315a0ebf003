-- Final state of the streaming daily counts: distinct non-header rows of the
-- newer release per division and occurrence day.
WITH distinct_rows AS (
    SELECT DISTINCT * FROM incidents_2020s
    WHERE row(dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd,
        crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc,
        weapon_used_cd, weapon_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4,
        location, cross_street, lat, lon)
    IS DISTINCT FROM row('DR_NO', 'Date Rptd', 'DATE OCC', 'TIME OCC', 'AREA', 'AREA NAME',
        'Rpt Dist No', 'Part 1-2', 'Crm Cd', 'Crm Cd Desc', 'Mocodes', 'Vict Age', 'Vict Sex',
        'Vict Descent', 'Premis Cd', 'Premis Desc', 'Weapon Used Cd', 'Weapon Desc', 'Status',
        'Status Desc', 'Crm Cd 1', 'Crm Cd 2', 'Crm Cd 3', 'Crm Cd 4', 'LOCATION', 'Cross Street',
        'LAT', 'LON')
)
SELECT area_name, CAST(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS day, count(*) AS n, count(*) FILTER (WHERE (status_desc IS NOT NULL AND status_desc NOT IN ('Invest Cont', 'UNK'))) AS n_closed
FROM distinct_rows WHERE try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
GROUP BY ALL
