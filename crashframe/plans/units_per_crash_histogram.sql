-- Number of crashes per count of distinct units.
SELECT unit_count, CAST(count(*) AS BIGINT) AS crash_count
FROM (SELECT crash_id, CAST(count(DISTINCT unit_nbr) AS BIGINT) AS unit_count FROM units GROUP BY crash_id)
GROUP BY unit_count
