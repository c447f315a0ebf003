-- Aggravated assaults by victim age band over the de-duplicated union.
WITH reports AS (
    SELECT * FROM incidents_2010s UNION SELECT * FROM incidents_2020s
)
SELECT CASE
        WHEN CASE WHEN regexp_full_match(trim(vict_age), '[+-]?[0-9]+') THEN TRY_CAST(trim(vict_age) AS INTEGER) END < 18 THEN 'Children'
        WHEN CASE WHEN regexp_full_match(trim(vict_age), '[+-]?[0-9]+') THEN TRY_CAST(trim(vict_age) AS INTEGER) END <= 24 THEN 'Young Adult'
        WHEN CASE WHEN regexp_full_match(trim(vict_age), '[+-]?[0-9]+') THEN TRY_CAST(trim(vict_age) AS INTEGER) END <= 64 THEN 'Adult'
        WHEN CASE WHEN regexp_full_match(trim(vict_age), '[+-]?[0-9]+') THEN TRY_CAST(trim(vict_age) AS INTEGER) END > 64 THEN 'Elderly'
        ELSE 'Unknown'
    END AS age_band, count(*) AS n
FROM reports
WHERE contains(crm_cd_desc, 'AGGRAVATED ASSAULT')
GROUP BY ALL
