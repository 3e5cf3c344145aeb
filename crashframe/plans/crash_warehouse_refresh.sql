WITH u AS (SELECT DISTINCT * FROM units), p AS (SELECT DISTINCT * FROM persons), c AS (SELECT DISTINCT * FROM charges),
d AS (SELECT DISTINCT * FROM damages), e AS (SELECT DISTINCT * FROM endorsements),
r AS (SELECT DISTINCT * FROM restrictions), k AS (SELECT DISTINCT * FROM crashes),
counts AS (
  SELECT 'units' AS table_name, (SELECT count(*) FROM units) AS delivered, (SELECT count(*) FROM u) AS different, 0 AS orphans
  UNION ALL SELECT 'persons', (SELECT count(*) FROM persons), (SELECT count(*) FROM p),
    (SELECT count(*) FROM p ANTI JOIN units USING (crash_id, unit_nbr))
  UNION ALL SELECT 'charges', (SELECT count(*) FROM charges), (SELECT count(*) FROM c),
    (SELECT count(*) FROM c ANTI JOIN units USING (crash_id, unit_nbr))
  UNION ALL SELECT 'damages', (SELECT count(*) FROM damages), (SELECT count(*) FROM d),
    (SELECT count(*) FROM d ANTI JOIN units USING (crash_id))
  UNION ALL SELECT 'endorsements', (SELECT count(*) FROM endorsements), (SELECT count(*) FROM e),
    (SELECT count(*) FROM e ANTI JOIN units USING (crash_id, unit_nbr))
  UNION ALL SELECT 'restrictions', (SELECT count(*) FROM restrictions), (SELECT count(*) FROM r),
    (SELECT count(*) FROM r ANTI JOIN units USING (crash_id, unit_nbr))
  UNION ALL SELECT 'crashes', (SELECT count(*) FROM crashes), (SELECT count(*) FROM k),
    (SELECT count(*) FROM k ANTI JOIN units USING (crash_id))
)
SELECT table_name, delivered AS delivered_rows, delivered - different AS repeated_rows, orphans AS orphan_rows,
       different - orphans AS stored_rows
FROM counts
