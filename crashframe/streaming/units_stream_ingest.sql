-- Final table of the units ingest: every distinct units row once.
SELECT DISTINCT * FROM units
