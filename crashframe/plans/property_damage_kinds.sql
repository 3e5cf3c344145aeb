-- Crashes per normalised kind of damaged property.
SELECT property, CAST(count(DISTINCT crash_id) AS BIGINT) AS crashes
FROM (SELECT upper(regexp_replace(regexp_replace(damaged_property, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g')) AS property,
             crash_id FROM damages)
WHERE property IS NOT NULL AND property <> ''
GROUP BY property
