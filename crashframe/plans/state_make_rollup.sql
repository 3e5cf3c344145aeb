-- Units and deaths per plate state and make, per state, and in total.
WITH rows AS (SELECT DISTINCT crash_id, unit_nbr, veh_lic_state_id, veh_make_id, death_cnt FROM units)
SELECT CASE grouping(veh_lic_state_id, veh_make_id) WHEN 0 THEN 'state_make' WHEN 1 THEN 'state' ELSE 'all' END
           AS grouping_level,
       veh_lic_state_id, veh_make_id,
       CAST(count(DISTINCT (crash_id, unit_nbr)) AS BIGINT) AS units,
       CAST(sum(coalesce(death_cnt, 0)) AS BIGINT) AS deaths
FROM rows
GROUP BY ROLLUP (veh_lic_state_id, veh_make_id)
