-- Distinct charges rows whose (person, charge) key has more than two rows.
WITH suspect AS (
    SELECT crash_id, unit_nbr, prsn_nbr, charge
    FROM charges
    GROUP BY crash_id, unit_nbr, prsn_nbr, charge
    HAVING count(*) > 2
)
SELECT DISTINCT c.crash_id, c.unit_nbr, c.prsn_nbr, c.charge, c.citation_nbr
FROM charges AS c
JOIN suspect AS s
  ON c.crash_id = s.crash_id AND c.unit_nbr = s.unit_nbr AND c.prsn_nbr = s.prsn_nbr
 AND c.charge IS NOT DISTINCT FROM s.charge
