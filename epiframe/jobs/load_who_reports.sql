-- WHO rows with country and date present, unchanged.
SELECT * FROM who_reports WHERE country IS NOT NULL AND date IS NOT NULL
