-- Per city, blocks and residents with a readable ZIP income.
WITH zips AS (
    SELECT zip_code, community,
        CASE WHEN regexp_full_match(replace(replace(estimated_median_income, '$', ''), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(replace(replace(estimated_median_income, '$', ''), ',', '') AS DOUBLE) END AS income
    FROM zip_income
),
blocks AS (SELECT DISTINCT * FROM census_blocks),
per_zip AS (SELECT zip_code, count(*) AS k, bool_or(income IS NOT NULL) AS readable FROM zips GROUP BY zip_code),
j AS (
    SELECT b.properties.city AS city, b.properties.pop_2010 AS pop, z.k, coalesce(z.readable, false) AS readable
    FROM blocks b LEFT JOIN per_zip z ON b.properties.zcta10 = z.zip_code
)
SELECT city, count(*) AS n_blocks, count(k) AS n_matched, count(*) FILTER (WHERE readable) AS n_readable,
    sum(pop) AS population, coalesce(sum(pop) FILTER (WHERE readable), 0) AS population_readable,
    count(*) FILTER (WHERE k > 1) AS n_multi_zip
FROM j GROUP BY city
