-- Crashes with more than 20 distinct units.
SELECT crash_id, CAST(count(DISTINCT unit_nbr) AS BIGINT) AS unit_count
FROM units GROUP BY crash_id HAVING count(DISTINCT unit_nbr) > 20
