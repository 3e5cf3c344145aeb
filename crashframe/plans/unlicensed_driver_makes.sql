-- Per make: units with an unlicensed person, and deaths over their distinct (unit, make, deaths) rows.
WITH unlicensed AS (
    SELECT DISTINCT crash_id, unit_nbr FROM persons
    WHERE upper(regexp_replace(drvr_lic_type_id, '^\s+|\s+$', '', 'g')) = 'UNLICENSED'
), rows AS (
    SELECT DISTINCT u.crash_id, u.unit_nbr, u.veh_make_id, u.death_cnt
    FROM units AS u JOIN unlicensed AS l ON u.crash_id = l.crash_id AND u.unit_nbr = l.unit_nbr
)
SELECT veh_make_id, CAST(count(DISTINCT (crash_id, unit_nbr)) AS BIGINT) AS units,
       CAST(sum(coalesce(death_cnt, 0)) AS BIGINT) AS deaths
FROM rows GROUP BY veh_make_id
