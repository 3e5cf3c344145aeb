-- Persons who died, per hour of day read from 24-hour or AM/PM clock texts.
WITH t AS (
    SELECT DISTINCT crash_id, unit_nbr, prsn_nbr, regexp_replace(prsn_death_time, '^\s+|\s+$', '', 'g') AS s
    FROM persons WHERE prsn_death_time IS NOT NULL
), hours AS (
    SELECT crash_id, unit_nbr, prsn_nbr,
           CASE
             WHEN regexp_full_match(s, '[0-9]{1,2}:[0-5][0-9]')
                  AND CAST(regexp_extract(s, '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 23
               THEN CAST(regexp_extract(s, '^([0-9]+)', 1) AS INTEGER)
             WHEN regexp_full_match(s, '[0-9]{1,2}:[0-5][0-9] [AaPp][Mm]')
                  AND CAST(regexp_extract(s, '^([0-9]+)', 1) AS INTEGER) BETWEEN 1 AND 12
               THEN CAST(regexp_extract(s, '^([0-9]+)', 1) AS INTEGER) % 12
                    + CASE WHEN upper(right(s, 2)) = 'PM' THEN 12 ELSE 0 END
           END AS death_hour
    FROM t
)
SELECT death_hour, CAST(count(DISTINCT (crash_id, unit_nbr, prsn_nbr)) AS BIGINT) AS persons
FROM hours GROUP BY death_hour
