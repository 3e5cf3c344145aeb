-- Per make as spelled: distinct units and crashes, and casualty sums over distinct unit rows.
WITH rows AS (SELECT DISTINCT crash_id, unit_nbr, veh_make_id, tot_injry_cnt, death_cnt FROM units)
SELECT veh_make_id,
       CAST(count(DISTINCT (crash_id, unit_nbr)) AS BIGINT) AS units,
       CAST(count(DISTINCT crash_id) AS BIGINT) AS crashes,
       CAST(sum(coalesce(tot_injry_cnt, 0)) AS BIGINT) AS injuries,
       CAST(sum(coalesce(death_cnt, 0)) AS BIGINT) AS deaths
FROM rows GROUP BY veh_make_id
