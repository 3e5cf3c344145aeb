-- Charges filed more than twice for one person and exact charge text (NULL is a value).
SELECT crash_id, unit_nbr, prsn_nbr, charge, CAST(count(*) AS BIGINT) AS row_count
FROM charges
GROUP BY crash_id, unit_nbr, prsn_nbr, charge
HAVING count(*) > 2
