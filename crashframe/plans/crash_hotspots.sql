-- Crashes per map cell with the Getis-Ord Gi* score of the cell and its neighbours.
WITH cells AS (
    SELECT floor(latitude * 100)::INT AS cell_lat, floor(longitude * 100)::INT AS cell_lon, count(DISTINCT crash_id) AS crashes
    FROM crashes
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
    GROUP BY ALL
),
totals AS (
    SELECT count(*) AS n, avg(crashes) AS m, sqrt(avg(crashes * crashes) - avg(crashes) ** 2) AS s,
        min(crashes) < max(crashes) AS varied
    FROM cells
),
sums AS (
    SELECT c.cell_lat, c.cell_lon, any_value(c.crashes) AS crashes, sum(o.crashes) AS t, count(*) AS w
    FROM cells c JOIN cells o
        ON o.cell_lat BETWEEN c.cell_lat - 1 AND c.cell_lat + 1 AND o.cell_lon BETWEEN c.cell_lon - 1 AND c.cell_lon + 1
    GROUP BY ALL
)
SELECT cell_lat, cell_lon, crashes,
    CASE WHEN varied AND w < n THEN round((t - m * w) / (s * sqrt((n * w - w * w) / (n - 1))), 6) END AS z_score
FROM sums, totals
