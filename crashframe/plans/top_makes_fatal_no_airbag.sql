-- Five car makes with most killed drivers whose airbag did not deploy.
WITH cars AS (
    SELECT DISTINCT crash_id, unit_nbr, veh_body_styl_id, veh_make_id
    FROM units
    WHERE contains(upper(veh_body_styl_id), 'CAR')
), dead_drivers AS (
    SELECT DISTINCT crash_id, unit_nbr, prsn_nbr, prsn_type_id, prsn_airbag_id, death_cnt, prsn_injry_sev_id
    FROM persons
    WHERE upper(prsn_type_id) = 'DRIVER'
      AND upper(prsn_airbag_id) = 'NOT DEPLOYED'
      AND upper(prsn_injry_sev_id) = 'KILLED'
)
SELECT veh_make_id
FROM cars JOIN dead_drivers USING (crash_id, unit_nbr)
GROUP BY veh_make_id
ORDER BY count(*) DESC, veh_make_id ASC NULLS LAST
LIMIT 5
