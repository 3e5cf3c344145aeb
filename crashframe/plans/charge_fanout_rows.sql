-- Charges rows of crashes with more than two charged units or person numbers.
SELECT crash_id, unit_nbr, prsn_nbr, charge, citation_nbr
FROM charges
WHERE crash_id IN (
    SELECT crash_id
    FROM charges
    GROUP BY crash_id
    HAVING count(DISTINCT unit_nbr) > 2 OR count(DISTINCT prsn_nbr) > 2
)
