-- ECDC rows with country and date present, unchanged.
SELECT * FROM ecdc_global WHERE country_region IS NOT NULL AND date IS NOT NULL
