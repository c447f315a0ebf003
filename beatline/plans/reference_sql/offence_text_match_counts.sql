-- Rows whose offence text contains AGGRAVATED ASSAULT, per release and offence.
WITH tagged AS (
    SELECT *, '2010s' AS release FROM incidents_2010s
    UNION ALL
    SELECT *, '2020s' AS release FROM incidents_2020s
)
SELECT release, crm_cd, crm_cd_desc, count(*) AS n
FROM tagged
WHERE contains(crm_cd_desc, 'AGGRAVATED ASSAULT')
GROUP BY ALL
