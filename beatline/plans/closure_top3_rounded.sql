-- Top three divisions per occurrence year by closed-case share.
-- Inputs: the views incidents_2010s and incidents_2020s (raw text releases).
-- The set union keeps identical rows once; an occurrence stamp that is not a
-- real `MM/dd/yyyy hh:mm:ss AM|PM` time gives a NULL year, which is ranked as
-- a group of its own, where no case counts as closed.  Shares are rounded half up to two decimals before
-- ranking; ties go to the division name, ascending.  Rows are equal where the
-- digests of all their fields are, so whole rows need not be shuffled.
WITH reports AS (
    SELECT first(area_name) AS area_name, first(status_desc) AS status_desc, first(date_occ) AS date_occ
    FROM (
        SELECT sha2(to_json(struct(*)), 256) AS digest, area_name, status_desc, date_occ FROM incidents_2010s
        UNION ALL
        SELECT sha2(to_json(struct(*)), 256) AS digest, area_name, status_desc, date_occ FROM incidents_2020s
    )
    GROUP BY digest
),
stamped AS (
    SELECT
        area_name,
        status_desc,
        CASE
            WHEN date_occ RLIKE '^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)\\z'
            THEN year(try_make_timestamp_ntz(
                try_cast(substr(date_occ, 7, 4) AS INT),
                try_cast(substr(date_occ, 1, 2) AS INT),
                try_cast(substr(date_occ, 4, 2) AS INT),
                try_cast(substr(date_occ, 12, 2) AS INT) % 12
                    + CASE WHEN substr(date_occ, 21, 2) = 'PM' THEN 12 ELSE 0 END,
                try_cast(substr(date_occ, 15, 2) AS INT),
                try_cast(substr(date_occ, 18, 2) AS INT)))
        END AS year
    FROM reports
),
counts AS (
    SELECT
        year,
        area_name,
        count(*) AS total,
        count_if(status_desc IS NOT NULL AND status_desc NOT IN ('Invest Cont', 'UNK')) AS closed
    FROM stamped
    GROUP BY year, area_name
),
rated AS (
    SELECT
        year,
        area_name,
        CASE WHEN year IS NULL THEN 0.0D ELSE CAST(round(closed * 100.0 / total, 2) AS DOUBLE) END AS closed_pct
    FROM counts
),
ranked AS (
    SELECT
        year,
        area_name,
        closed_pct,
        row_number() OVER (PARTITION BY year ORDER BY closed_pct DESC, area_name ASC) AS rank
    FROM rated
)
SELECT year, area_name, closed_pct, rank
FROM ranked
WHERE rank <= 3
ORDER BY year NULLS FIRST, rank
