-- Distinct crashes per county in each 24 hours that begin at a full hour.
WITH placed AS (
    SELECT DISTINCT crash_id, date_trunc('hour', crash_time) AS hour, upper(trim(cnty_id, E' \t\n\r\f\x0B')) AS county
    FROM crashes WHERE crash_time IS NOT NULL
)
SELECT CASE WHEN county NOT IN ('', 'NA', 'UNKNOWN') THEN county END AS county,
       CAST(hour - to_hours(CAST(back AS INTEGER)) AS TIMESTAMP) AS window_start, CAST(count(DISTINCT crash_id) AS BIGINT) AS crashes
FROM placed CROSS JOIN range(24) AS hours(back)
GROUP BY ALL
