-- Makes ranked third to fifth by sum(injuries) + sum(deaths) over distinct unit rows.
SELECT veh_make_id, total_injuries_count
FROM (
    SELECT veh_make_id,
           CAST(sum(tot_injry_cnt) + sum(death_cnt) AS BIGINT) AS total_injuries_count
    FROM (SELECT DISTINCT crash_id, unit_nbr, veh_make_id, tot_injry_cnt, death_cnt FROM units) AS u
    GROUP BY veh_make_id
) AS totals
ORDER BY total_injuries_count DESC NULLS LAST, veh_make_id ASC NULLS LAST
LIMIT 3 OFFSET 2
