-- Persons charged with more than one distinct exact charge text.
SELECT crash_id, unit_nbr, prsn_nbr, CAST(count(DISTINCT charge) AS BIGINT) AS child_count
FROM charges GROUP BY crash_id, unit_nbr, prsn_nbr HAVING count(DISTINCT charge) > 1
