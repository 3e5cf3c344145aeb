-- Units holding more than one person number.
SELECT crash_id, unit_nbr, CAST(count(DISTINCT prsn_nbr) AS BIGINT) AS child_count
FROM persons GROUP BY crash_id, unit_nbr HAVING count(DISTINCT prsn_nbr) > 1
