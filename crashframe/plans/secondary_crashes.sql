-- Crashes within an hour after another crash and within 1,000 metres of it, each with the latest such crash.
WITH spots AS (
    SELECT DISTINCT crash_id, crash_time, radians(latitude) AS lat, radians(longitude) AS lon
    FROM crashes
    WHERE crash_time IS NOT NULL
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
),
pairs AS (
    SELECT b.crash_id, a.crash_id AS primary_crash_id, (epoch_us(b.crash_time) - epoch_us(a.crash_time)) / 60000000 AS minutes_after
    FROM spots a JOIN spots b
        ON b.crash_time > a.crash_time AND b.crash_time <= a.crash_time + INTERVAL 60 MINUTE
    WHERE a.crash_id <> b.crash_id
        AND 2 * 6371000 * asin(least(1, sqrt(
            sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2
        ))) <= 1000
)
SELECT crash_id, primary_crash_id, minutes_after
FROM pairs
QUALIFY row_number() OVER (PARTITION BY crash_id ORDER BY minutes_after, primary_crash_id) = 1
