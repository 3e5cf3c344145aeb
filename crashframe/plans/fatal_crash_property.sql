-- Normalised kinds of damaged property in crashes with a units row with deaths.
SELECT property, CAST(count(DISTINCT crash_id) AS BIGINT) AS crashes
FROM (SELECT upper(regexp_replace(regexp_replace(damaged_property, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g')) AS property,
             crash_id FROM damages)
WHERE property IS NOT NULL AND property <> ''
  AND crash_id IN (SELECT crash_id FROM units WHERE death_cnt > 0)
GROUP BY property
