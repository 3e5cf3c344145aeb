-- Units with more than three licence-endorsement rows.
SELECT crash_id, unit_nbr, CAST(count(*) AS BIGINT) AS row_count
FROM endorsements GROUP BY crash_id, unit_nbr HAVING count(*) > 3
