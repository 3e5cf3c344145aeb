-- Unit keys found on more than one distinct units row.
SELECT crash_id, unit_nbr, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT DISTINCT * FROM units)
GROUP BY crash_id, unit_nbr HAVING count(*) > 1
