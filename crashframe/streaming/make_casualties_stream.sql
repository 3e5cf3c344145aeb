-- Final running totals per make: sums over distinct (unit, make, injuries, deaths) rows, NULL as 0.
SELECT veh_make_id, CAST(sum(coalesce(tot_injry_cnt, 0)) AS BIGINT) AS injuries,
       CAST(sum(coalesce(death_cnt, 0)) AS BIGINT) AS deaths
FROM (SELECT DISTINCT crash_id, unit_nbr, veh_make_id, tot_injry_cnt, death_cnt FROM units)
GROUP BY veh_make_id
