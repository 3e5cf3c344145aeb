-- Crashes whose charges name more than two distinct person numbers.
SELECT crash_id, CAST(count(DISTINCT prsn_nbr) AS BIGINT) AS child_count
FROM charges GROUP BY crash_id HAVING count(DISTINCT prsn_nbr) > 2
