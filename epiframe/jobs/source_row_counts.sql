-- Availability and row count of each fact table.
SELECT 'case_series' AS source, true AS available, CAST(count(*) AS BIGINT) AS row_count, CAST(NULL AS VARCHAR) AS error FROM case_series
UNION ALL SELECT 'ecdc_global', true, count(*), NULL FROM ecdc_global
UNION ALL SELECT 'who_reports', true, count(*), NULL FROM who_reports
UNION ALL SELECT 'vaccinations', true, count(*), NULL FROM vaccinations
UNION ALL SELECT 'travel_restrictions', true, count(*), NULL FROM travel_restrictions
UNION ALL SELECT 'rki_counties', true, count(*), NULL FROM rki_counties
