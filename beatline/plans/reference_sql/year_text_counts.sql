-- Older-release rows per division whose occurrence text names 2015.
SELECT area_name, count(*) AS n, count(*) FILTER (WHERE try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL) AS n_parseable
FROM incidents_2010s
WHERE contains(date_occ, '2015')
GROUP BY area_name
