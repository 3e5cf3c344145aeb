-- Crashes, fatal and alcohol-related crashes per weekday (Monday is 1) and hour.
WITH times AS (SELECT crash_id, min(crash_time) AS t FROM crashes GROUP BY crash_id),
flags AS (
    SELECT crash_id, coalesce(bool_or(death_cnt > 0), false) AS fatal,
        coalesce(bool_or(contains(upper(contrib_factr_1_id), 'ALCOHOL')), false)
        OR coalesce(bool_or(contains(upper(contrib_factr_2_id), 'ALCOHOL')), false) AS alcohol
    FROM units
    GROUP BY crash_id
)
SELECT isodow(t) AS weekday, hour(t) AS hour, count(*) AS crashes,
    count(*) FILTER (WHERE fatal) AS fatal_crashes, count(*) FILTER (WHERE alcohol) AS alcohol_crashes
FROM times FULL JOIN flags USING (crash_id)
GROUP BY ALL
