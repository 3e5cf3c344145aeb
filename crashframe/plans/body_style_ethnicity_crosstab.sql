-- Unit-person pairs per body style by normalised ethnicity.
WITH pairs AS (
    SELECT s.veh_body_styl_id, upper(regexp_replace(e.prsn_ethnicity_id, '^\s+|\s+$', '', 'g')) AS eth
    FROM (SELECT DISTINCT crash_id, unit_nbr, veh_body_styl_id FROM units) AS s
    JOIN (SELECT DISTINCT crash_id, unit_nbr, prsn_nbr, prsn_ethnicity_id FROM persons) AS e
      ON s.crash_id = e.crash_id AND s.unit_nbr = e.unit_nbr
)
SELECT veh_body_styl_id,
       CAST(count_if(eth = 'WHITE') AS BIGINT) AS white,
       CAST(count_if(eth = 'HISPANIC') AS BIGINT) AS hispanic,
       CAST(count_if(eth = 'BLACK') AS BIGINT) AS black,
       CAST(count_if(eth = 'ASIAN') AS BIGINT) AS asian,
       CAST(count_if(eth IS NULL OR eth NOT IN ('WHITE', 'HISPANIC', 'BLACK', 'ASIAN')) AS BIGINT) AS other,
       CAST(count(*) AS BIGINT) AS total
FROM pairs GROUP BY veh_body_styl_id
