WITH labelled AS (
  SELECT DISTINCT crash_id, latitude AS lat, longitude AS lon,
         nullif(nullif(nullif(upper(trim(cnty_id, E' \t\n\x0b\f\r')), ''), 'NA'), 'UNKNOWN') AS county,
         coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                  AND NOT (latitude = 0 AND longitude = 0), false) AS placed
  FROM crashes
), pairs AS (
  SELECT a.crash_id, b.county, b.crash_id AS nearest_crash_id,
         2 * 6371000 * asin(sqrt(least(1.0, sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS distance_m
  FROM labelled a, labelled b
  WHERE a.placed AND b.placed AND b.county IS NOT NULL
    AND a.crash_id NOT IN (SELECT crash_id FROM labelled WHERE county IS NOT NULL)
)
SELECT crash_id, county, nearest_crash_id, distance_m FROM pairs
QUALIFY row_number() OVER (PARTITION BY crash_id ORDER BY distance_m, nearest_crash_id, county) = 1
