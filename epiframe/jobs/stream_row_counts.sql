-- Row count of each fact table after the whole stream.
SELECT 'case_series' AS source, true AS available, CAST(count(*) AS BIGINT) AS row_count FROM case_series
UNION ALL SELECT 'ecdc_global', true, count(*) FROM ecdc_global
UNION ALL SELECT 'who_reports', true, count(*) FROM who_reports
UNION ALL SELECT 'vaccinations', true, count(*) FROM vaccinations
UNION ALL SELECT 'travel_restrictions', true, count(*) FROM travel_restrictions
UNION ALL SELECT 'rki_counties', true, count(*) FROM rki_counties
