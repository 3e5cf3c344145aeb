-- Charges and charged persons per normalised charge text.
WITH rows AS (
    SELECT DISTINCT upper(regexp_replace(regexp_replace(charge, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g')) AS charge,
           crash_id, unit_nbr, prsn_nbr, citation_nbr
    FROM charges
)
SELECT charge, CAST(count(*) AS BIGINT) AS charges,
       CAST(count(DISTINCT (crash_id, unit_nbr, prsn_nbr)) AS BIGINT) AS persons
FROM rows WHERE charge IS NOT NULL AND charge <> ''
GROUP BY charge
