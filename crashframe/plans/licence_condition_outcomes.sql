-- Units and fatal units per licence endorsement and restriction as spelled.
WITH conditions AS (
    SELECT DISTINCT 'endorsement' AS kind, drvr_lic_endors_id AS condition, crash_id, unit_nbr FROM endorsements
    UNION
    SELECT DISTINCT 'restriction' AS kind, drvr_lic_restric_id AS condition, crash_id, unit_nbr FROM restrictions
), fatal AS (SELECT DISTINCT crash_id, unit_nbr FROM units WHERE death_cnt > 0)
SELECT c.kind, c.condition, CAST(count(*) AS BIGINT) AS units, CAST(count(f.crash_id) AS BIGINT) AS fatal_units
FROM conditions AS c LEFT JOIN fatal AS f ON c.crash_id = f.crash_id AND c.unit_nbr = f.unit_nbr
GROUP BY c.kind, c.condition
