-- Each unit with every time and place reported for its crash.
SELECT DISTINCT u.crash_id, u.unit_nbr, c.crash_time, c.cnty_id, c.latitude, c.longitude
FROM units u JOIN crashes c ON u.crash_id = c.crash_id
