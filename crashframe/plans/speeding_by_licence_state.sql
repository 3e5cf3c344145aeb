-- Persons with a speeding charge per normalised driver licence state.
WITH speeders AS (
    SELECT DISTINCT crash_id, unit_nbr, prsn_nbr FROM charges WHERE contains(upper(charge), 'SPEED')
)
SELECT upper(regexp_replace(p.drvr_lic_state_id, '^\s+|\s+$', '', 'g')) AS licence_state,
       CAST(count(DISTINCT (p.crash_id, p.unit_nbr, p.prsn_nbr)) AS BIGINT) AS persons
FROM persons AS p JOIN speeders AS s
  ON p.crash_id = s.crash_id AND p.unit_nbr = s.unit_nbr AND p.prsn_nbr = s.prsn_nbr
GROUP BY ALL
