-- Per normalised contributing factor: units naming it, units with a row with deaths, and their share.
WITH named AS (
    SELECT DISTINCT crash_id, unit_nbr, upper(regexp_replace(f, '^\s+|\s+$', '', 'g')) AS factor
    FROM (SELECT crash_id, unit_nbr, contrib_factr_1_id, contrib_factr_2_id, contrib_factr_p1_id FROM units)
    UNPIVOT (f FOR col IN (contrib_factr_1_id, contrib_factr_2_id, contrib_factr_p1_id))
), fatal AS (SELECT DISTINCT crash_id, unit_nbr FROM units WHERE death_cnt > 0)
SELECT n.factor, CAST(count(*) AS BIGINT) AS units, CAST(count(f.crash_id) AS BIGINT) AS fatal_units,
       count(f.crash_id) / count(*) AS fatal_share
FROM named AS n LEFT JOIN fatal AS f ON n.crash_id = f.crash_id AND n.unit_nbr = f.unit_nbr
WHERE n.factor IS NOT NULL AND n.factor <> ''
GROUP BY n.factor
