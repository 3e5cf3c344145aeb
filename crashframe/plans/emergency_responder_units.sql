-- Responder units per body style, and their crashes in which a units row has deaths.
WITH responders AS (
    SELECT DISTINCT veh_body_styl_id, crash_id, unit_nbr
    FROM units WHERE upper(regexp_replace(emer_respndr_fl, '^\s+|\s+$', '', 'g')) = 'Y'
), fatal AS (SELECT DISTINCT crash_id FROM units WHERE death_cnt > 0)
SELECT veh_body_styl_id, CAST(count(*) AS BIGINT) AS units,
       CAST(count(DISTINCT CASE WHEN crash_id IN (SELECT crash_id FROM fatal) THEN crash_id END) AS BIGINT) AS fatal_crashes
FROM responders GROUP BY veh_body_styl_id
