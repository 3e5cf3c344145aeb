-- VINs (trimmed, upper-cased, 17 letters or digits with a letter) found in more than one crash.
WITH keyed AS (
    SELECT v AS vin, crash_id, unit_nbr
    FROM (SELECT upper(regexp_replace(vin, '^\s+|\s+$', '', 'g')) AS v, crash_id, unit_nbr FROM units)
    WHERE regexp_full_match(v, '[A-Z0-9]{17}') AND regexp_matches(v, '[A-Z]')
)
SELECT vin, CAST(count(DISTINCT crash_id) AS BIGINT) AS crash_count,
       CAST(count(DISTINCT (crash_id, unit_nbr)) AS BIGINT) AS units
FROM keyed GROUP BY vin HAVING count(DISTINCT crash_id) > 1
