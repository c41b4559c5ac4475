-- Share of usable values per column of every fact table.
WITH c AS (
SELECT 'case_series' AS table_name, 'country_region' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(country_region) AS BIGINT) AS non_null FROM case_series
UNION ALL SELECT 'case_series' AS table_name, 'province_state' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(province_state) AS BIGINT) AS non_null FROM case_series
UNION ALL SELECT 'case_series' AS table_name, 'date' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(date) AS BIGINT) AS non_null FROM case_series
UNION ALL SELECT 'case_series' AS table_name, 'case_type' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(case_type) AS BIGINT) AS non_null FROM case_series
UNION ALL SELECT 'case_series' AS table_name, 'cases' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(cases) AS BIGINT) AS non_null FROM case_series
UNION ALL SELECT 'case_series' AS table_name, 'last_updated_date' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(last_updated_date) AS BIGINT) AS non_null FROM case_series
UNION ALL SELECT 'ecdc_global' AS table_name, 'country_region' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(country_region) AS BIGINT) AS non_null FROM ecdc_global
UNION ALL SELECT 'ecdc_global' AS table_name, 'date' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(date) AS BIGINT) AS non_null FROM ecdc_global
UNION ALL SELECT 'ecdc_global' AS table_name, 'cases' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(cases) AS BIGINT) AS non_null FROM ecdc_global
UNION ALL SELECT 'ecdc_global' AS table_name, 'deaths' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(deaths) AS BIGINT) AS non_null FROM ecdc_global
UNION ALL SELECT 'ecdc_global' AS table_name, 'cases_since_prev_day' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(cases_since_prev_day) AS BIGINT) AS non_null FROM ecdc_global
UNION ALL SELECT 'ecdc_global' AS table_name, 'deaths_since_prev_day' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(deaths_since_prev_day) AS BIGINT) AS non_null FROM ecdc_global
UNION ALL SELECT 'ecdc_global' AS table_name, 'population' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(population) AS BIGINT) AS non_null FROM ecdc_global
UNION ALL SELECT 'who_reports' AS table_name, 'country' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(country) AS BIGINT) AS non_null FROM who_reports
UNION ALL SELECT 'who_reports' AS table_name, 'date' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(date) AS BIGINT) AS non_null FROM who_reports
UNION ALL SELECT 'who_reports' AS table_name, 'total_cases' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(total_cases) AS BIGINT) AS non_null FROM who_reports
UNION ALL SELECT 'who_reports' AS table_name, 'cases_new' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(cases_new) AS BIGINT) AS non_null FROM who_reports
UNION ALL SELECT 'who_reports' AS table_name, 'deaths' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(deaths) AS BIGINT) AS non_null FROM who_reports
UNION ALL SELECT 'who_reports' AS table_name, 'deaths_new' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(deaths_new) AS BIGINT) AS non_null FROM who_reports
UNION ALL SELECT 'who_reports' AS table_name, 'transmission_classification' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(transmission_classification) AS BIGINT) AS non_null FROM who_reports
UNION ALL SELECT 'who_reports' AS table_name, 'days_since_last_reported_case' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(days_since_last_reported_case) AS BIGINT) AS non_null FROM who_reports
UNION ALL SELECT 'vaccinations' AS table_name, 'country_region' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(country_region) AS BIGINT) AS non_null FROM vaccinations
UNION ALL SELECT 'vaccinations' AS table_name, 'date' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(date) AS BIGINT) AS non_null FROM vaccinations
UNION ALL SELECT 'vaccinations' AS table_name, 'total_vaccinations' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(total_vaccinations) AS BIGINT) AS non_null FROM vaccinations
UNION ALL SELECT 'vaccinations' AS table_name, 'people_vaccinated' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(people_vaccinated) AS BIGINT) AS non_null FROM vaccinations
UNION ALL SELECT 'vaccinations' AS table_name, 'people_fully_vaccinated' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(people_fully_vaccinated) AS BIGINT) AS non_null FROM vaccinations
UNION ALL SELECT 'vaccinations' AS table_name, 'daily_vaccinations' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(daily_vaccinations) AS BIGINT) AS non_null FROM vaccinations
UNION ALL SELECT 'vaccinations' AS table_name, 'total_vaccinations_per_hundred' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN isfinite(total_vaccinations_per_hundred) THEN total_vaccinations_per_hundred END) AS BIGINT) AS non_null FROM vaccinations
UNION ALL SELECT 'vaccinations' AS table_name, 'people_vaccinated_per_hundred' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN isfinite(people_vaccinated_per_hundred) THEN people_vaccinated_per_hundred END) AS BIGINT) AS non_null FROM vaccinations
UNION ALL SELECT 'vaccinations' AS table_name, 'people_fully_vaccinated_per_hundred' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN isfinite(people_fully_vaccinated_per_hundred) THEN people_fully_vaccinated_per_hundred END) AS BIGINT) AS non_null FROM vaccinations
UNION ALL SELECT 'vaccinations' AS table_name, 'daily_vaccinations_per_million' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN isfinite(daily_vaccinations_per_million) THEN daily_vaccinations_per_million END) AS BIGINT) AS non_null FROM vaccinations
UNION ALL SELECT 'vaccinations' AS table_name, 'vaccines' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(vaccines) AS BIGINT) AS non_null FROM vaccinations
UNION ALL SELECT 'travel_restrictions' AS table_name, 'country' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(country) AS BIGINT) AS non_null FROM travel_restrictions
UNION ALL SELECT 'travel_restrictions' AS table_name, 'airline' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(airline) AS BIGINT) AS non_null FROM travel_restrictions
UNION ALL SELECT 'travel_restrictions' AS table_name, 'restriction_text' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(restriction_text) AS BIGINT) AS non_null FROM travel_restrictions
UNION ALL SELECT 'travel_restrictions' AS table_name, 'published' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(published) AS BIGINT) AS non_null FROM travel_restrictions
UNION ALL SELECT 'travel_restrictions' AS table_name, 'sources' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(sources) AS BIGINT) AS non_null FROM travel_restrictions
UNION ALL SELECT 'travel_restrictions' AS table_name, 'lat' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN isfinite(lat) THEN lat END) AS BIGINT) AS non_null FROM travel_restrictions
UNION ALL SELECT 'travel_restrictions' AS table_name, 'long' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN isfinite(long) THEN long END) AS BIGINT) AS non_null FROM travel_restrictions
UNION ALL SELECT 'rki_counties' AS table_name, 'county' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(county) AS BIGINT) AS non_null FROM rki_counties
UNION ALL SELECT 'rki_counties' AS table_name, 'cases' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(cases) AS BIGINT) AS non_null FROM rki_counties
UNION ALL SELECT 'rki_counties' AS table_name, 'deaths' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(deaths) AS BIGINT) AS non_null FROM rki_counties
UNION ALL SELECT 'rki_counties' AS table_name, 'cases_per_100k' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN isfinite(cases_per_100k) THEN cases_per_100k END) AS BIGINT) AS non_null FROM rki_counties
UNION ALL SELECT 'rki_counties' AS table_name, 'death_rate' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN isfinite(death_rate) THEN death_rate END) AS BIGINT) AS non_null FROM rki_counties
UNION ALL SELECT 'rki_counties' AS table_name, 'population' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(population) AS BIGINT) AS non_null FROM rki_counties
UNION ALL SELECT 'rki_counties' AS table_name, 'last_update_date' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(last_update_date) AS BIGINT) AS non_null FROM rki_counties
)
SELECT table_name, column_name, rows, non_null,
       CASE WHEN rows > 0 THEN CAST(non_null AS DOUBLE) / CAST(rows AS DOUBLE) * 100.0 END AS completeness_pct
FROM c
