-- The ZIP income list with incomes read as numbers.
WITH zips AS (
    SELECT zip_code, community,
        CASE WHEN regexp_full_match(replace(replace(estimated_median_income, '$', ''), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(replace(replace(estimated_median_income, '$', ''), ',', '') AS DOUBLE) END AS income
    FROM zip_income
)
SELECT zip_code, community, income, income IS NOT NULL AS readable FROM zips
