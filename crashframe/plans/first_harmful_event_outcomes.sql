-- Crashes, units and deaths per normalised first harmful event.
WITH rows AS (
    SELECT DISTINCT crash_id, unit_nbr,
           upper(regexp_replace(first_harm_evt_inv_id, '^\s+|\s+$', '', 'g')) AS event, death_cnt
    FROM units
)
SELECT event, CAST(count(DISTINCT crash_id) AS BIGINT) AS crashes,
       CAST(count(DISTINCT (crash_id, unit_nbr)) AS BIGINT) AS units,
       CAST(sum(coalesce(death_cnt, 0)) AS BIGINT) AS deaths
FROM rows GROUP BY event
