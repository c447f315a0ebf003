-- The three highest and three lowest communities by income per capita.
WITH zips AS (
    SELECT zip_code, community,
        CASE WHEN regexp_full_match(replace(replace(estimated_median_income, '$', ''), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(replace(replace(estimated_median_income, '$', ''), ',', '') AS DOUBLE) END AS income
    FROM zip_income
),
pairs AS (
    SELECT b.properties.comm AS comm, b.properties.pop_2010 AS pop, b.properties.housing10 AS housing, z.income
    FROM census_blocks b JOIN zips z ON b.properties.zcta10 = z.zip_code
),
profile AS (
    SELECT comm, sum(pop) AS population, sum(housing) AS households, avg(income) AS avg_income
    FROM pairs GROUP BY comm
),
ipc AS (
    SELECT comm, households * avg_income / population AS income_per_capita
    FROM profile WHERE population > 0 AND avg_income IS NOT NULL AND comm IS NOT NULL
),
ranked AS (
    SELECT 'highest' AS tier, CAST(row_number() OVER (ORDER BY income_per_capita DESC, comm) AS INTEGER) AS position,
        comm, income_per_capita FROM ipc
    UNION ALL
    SELECT 'lowest', CAST(row_number() OVER (ORDER BY income_per_capita ASC, comm) AS INTEGER),
        comm, income_per_capita FROM ipc
)
SELECT * FROM ranked WHERE position <= 3
