-- Units and deaths per four-digit model year (NULL otherwise).
WITH rows AS (
    SELECT DISTINCT crash_id, unit_nbr, veh_mod_year, death_cnt FROM units
), typed AS (
    SELECT CASE WHEN regexp_full_match(veh_mod_year, '[0-9]{4}') THEN CAST(veh_mod_year AS INTEGER) END AS model_year,
           crash_id, unit_nbr, death_cnt
    FROM rows
)
SELECT model_year, CAST(count(DISTINCT (crash_id, unit_nbr)) AS BIGINT) AS units,
       CAST(sum(coalesce(death_cnt, 0)) AS BIGINT) AS deaths
FROM typed GROUP BY model_year
