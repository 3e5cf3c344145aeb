-- Final clean table of the charges stream: distinct rows with a charge text that is not blank.
SELECT DISTINCT * FROM charges
WHERE charge IS NOT NULL AND regexp_replace(charge, '^\s+|\s+$', '', 'g') <> ''
