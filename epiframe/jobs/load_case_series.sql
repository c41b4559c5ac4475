-- Case series rows with every key column present, unchanged.
SELECT * FROM case_series
WHERE country_region IS NOT NULL AND date IS NOT NULL AND case_type IS NOT NULL
