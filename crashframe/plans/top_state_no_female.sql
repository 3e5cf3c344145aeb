-- Licence state with most crashes in which no female took part.
WITH rows AS (
    SELECT DISTINCT crash_id, unit_nbr, prsn_nbr, prsn_type_id, drvr_lic_state_id, prsn_gndr_id
    FROM persons
), female_crashes AS (
    SELECT DISTINCT crash_id FROM rows WHERE upper(prsn_gndr_id) = 'FEMALE'
)
SELECT drvr_lic_state_id
FROM rows
WHERE crash_id NOT IN (SELECT crash_id FROM female_crashes)
GROUP BY drvr_lic_state_id
ORDER BY count(DISTINCT crash_id) DESC, drvr_lic_state_id ASC NULLS LAST
LIMIT 1
