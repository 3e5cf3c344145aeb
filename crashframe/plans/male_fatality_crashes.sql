-- Crashes with more than two distinct killed males (gender and severity compared upper-cased).
SELECT crash_id, CAST(count(*) AS BIGINT) AS cnt
FROM (
    SELECT DISTINCT crash_id, unit_nbr, prsn_nbr, prsn_gndr_id, prsn_injry_sev_id
    FROM persons
    WHERE upper(prsn_gndr_id) = 'MALE' AND upper(prsn_injry_sev_id) = 'KILLED'
) AS killed_males
GROUP BY crash_id
HAVING count(*) > 2
