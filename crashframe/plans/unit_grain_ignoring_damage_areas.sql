-- Unit keys still on more than one distinct row once the damage-area columns are dropped.
SELECT crash_id, unit_nbr, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT DISTINCT * EXCLUDE (veh_dmag_area_1_id, veh_dmag_area_2_id) FROM units)
GROUP BY crash_id, unit_nbr HAVING count(*) > 1
