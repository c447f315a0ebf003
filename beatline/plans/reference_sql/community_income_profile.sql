-- Population, households, mean ZIP income and income per capita per community.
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
)
SELECT comm, population, households, avg_income,
    CASE WHEN population > 0 THEN households * avg_income / population END AS income_per_capita
FROM profile
