-- Crashes with more than three property-damage rows.
SELECT crash_id, CAST(count(*) AS BIGINT) AS row_count FROM damages GROUP BY crash_id HAVING count(*) > 3
