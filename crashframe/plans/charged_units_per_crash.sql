-- Crashes whose charges name more than two distinct units.
SELECT crash_id, CAST(count(DISTINCT unit_nbr) AS BIGINT) AS child_count
FROM charges GROUP BY crash_id HAVING count(DISTINCT unit_nbr) > 2
