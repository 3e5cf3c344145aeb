-- Units naming each normalised contributing factor in any of the three factor columns.
WITH named AS (
    SELECT crash_id, unit_nbr, upper(regexp_replace(f, '^\s+|\s+$', '', 'g')) AS factor
    FROM (SELECT crash_id, unit_nbr, contrib_factr_1_id, contrib_factr_2_id, contrib_factr_p1_id FROM units)
    UNPIVOT (f FOR col IN (contrib_factr_1_id, contrib_factr_2_id, contrib_factr_p1_id))
)
SELECT factor, CAST(count(DISTINCT (crash_id, unit_nbr)) AS BIGINT) AS unit_count
FROM named WHERE factor IS NOT NULL AND factor <> ''
GROUP BY factor
