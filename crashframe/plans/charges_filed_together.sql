-- Pairs of charges against one person, and how much more often than chance they meet.
WITH filed AS (
    SELECT DISTINCT crash_id, unit_nbr, prsn_nbr, upper(trim(regexp_replace(charge, '[ \t\n\x0B\f\r]+', ' ', 'g'))) AS charge
    FROM charges
    WHERE trim(regexp_replace(charge, '[ \t\n\x0B\f\r]+', ' ', 'g')) <> ''
),
single AS (SELECT charge, count(*) AS persons FROM filed GROUP BY charge),
everyone AS (SELECT count(DISTINCT (crash_id, unit_nbr, prsn_nbr)) AS persons FROM filed),
pairs AS (
    SELECT a.charge AS charge_a, b.charge AS charge_b, count(*) AS persons
    FROM filed a JOIN filed b USING (crash_id, unit_nbr, prsn_nbr)
    WHERE a.charge < b.charge
    GROUP BY ALL
)
SELECT charge_a, charge_b, p.persons, p.persons::DOUBLE * e.persons / (a.persons::DOUBLE * b.persons) AS lift
FROM pairs p JOIN single a ON a.charge = charge_a JOIN single b ON b.charge = charge_b, everyone e
