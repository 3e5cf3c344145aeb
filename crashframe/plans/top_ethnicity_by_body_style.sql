-- Most frequent ethnicity per body style, ties to the ethnicity sorting first.
WITH styles AS (
    SELECT DISTINCT crash_id, unit_nbr, veh_body_styl_id
    FROM units
    WHERE veh_body_styl_id IS NOT NULL
      AND veh_body_styl_id NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
), ethnicities AS (
    SELECT DISTINCT crash_id, unit_nbr, prsn_nbr, prsn_ethnicity_id
    FROM persons
    WHERE prsn_ethnicity_id IS NOT NULL AND prsn_ethnicity_id NOT IN ('NA', 'UNKNOWN', 'OTHER')
), counts AS (
    SELECT veh_body_styl_id, prsn_ethnicity_id, count(*) AS pairs
    FROM styles JOIN ethnicities USING (crash_id, unit_nbr)
    GROUP BY veh_body_styl_id, prsn_ethnicity_id
)
SELECT veh_body_styl_id, prsn_ethnicity_id
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY veh_body_styl_id ORDER BY pairs DESC, prsn_ethnicity_id ASC NULLS LAST
    ) AS rn
    FROM counts
) AS ranked
WHERE rn = 1
