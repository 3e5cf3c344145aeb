-- Crashes and fatal crashes per sorted set of normalised unit kinds, joined with ' + '.
WITH kinds AS (
    SELECT crash_id,
           nullif(upper(regexp_replace(unit_desc_id, '^\s+|\s+$', '', 'g')), '') AS kind,
           coalesce(death_cnt, 0) > 0 AS fatal
    FROM units
), per_crash AS (
    SELECT crash_id, list_sort(list(DISTINCT kind) FILTER (WHERE kind IS NOT NULL)) AS kinds, bool_or(fatal) AS fatal
    FROM kinds GROUP BY crash_id
)
SELECT CASE WHEN len(kinds) > 0 THEN array_to_string(kinds, ' + ') END AS unit_mix,
       CAST(count(*) AS BIGINT) AS crashes, CAST(count_if(fatal) AS BIGINT) AS fatal_crashes
FROM per_crash GROUP BY ALL
