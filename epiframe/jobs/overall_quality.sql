-- Mean rounded coverage of the five sources, with a rating and completeness level.
WITH names AS (
    SELECT country_region AS c FROM case_series UNION ALL SELECT country_region FROM ecdc_global
    UNION ALL SELECT country FROM who_reports UNION ALL SELECT country_region FROM vaccinations
    UNION ALL SELECT country FROM travel_restrictions
), trimmed AS (
    SELECT regexp_replace(c, '^[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS t FROM names WHERE c IS NOT NULL
), req AS (
    SELECT upper(t) AS name_key,
           coalesce(min(t) FILTER (WHERE t <> upper(t) AND t <> lower(t)), min(t)) AS country
    FROM trimmed WHERE t <> '' GROUP BY upper(t)
), jhu AS (
    SELECT upper(country_region) AS name_key, max(cases) AS jhu_max_cases FROM case_series
    WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' AND upper(case_type) = 'CONFIRMED' AND cases IS NOT NULL GROUP BY 1
), ec AS (
    SELECT upper(country_region) AS name_key, max(cases) AS ecdc_total_cases, max(deaths) AS ecdc_total_deaths,
           max(population) AS ecdc_population, CAST(sum(cases_since_prev_day) AS BIGINT) AS ecdc_new_cases_period,
           count(*) AS ecdc_rows
    FROM ecdc_global WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' GROUP BY 1
), wh AS (
    SELECT upper(country) AS name_key, max(total_cases) AS who_total_cases, max(deaths) AS who_total_deaths,
           CAST(sum(cases_new) AS BIGINT) AS who_new_cases_period, count(*) AS who_reports_count
    FROM who_reports WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' GROUP BY 1
), va AS (
    SELECT upper(country_region) AS name_key, max(total_vaccinations) AS vaccination_total_vaccinations,
           max(people_fully_vaccinated_per_hundred) AS vaccination_fully_vaccinated_rate,
           max(date) AS vaccination_last_vaccination_report, count(*) AS vaccination_rows
    FROM vaccinations WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' GROUP BY 1
), tr AS (
    SELECT upper(country) AS name_key, count(*) AS restrictions_total_restrictions,
           min(published) AS restrictions_first_restriction, max(published) AS restrictions_last_restriction
    FROM travel_restrictions WHERE published BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' GROUP BY 1
), base AS (
    SELECT req.country, jhu.jhu_max_cases, ec.ecdc_total_cases, ec.ecdc_total_deaths, ec.ecdc_population,
           ec.ecdc_new_cases_period, wh.who_total_cases, wh.who_total_deaths, wh.who_new_cases_period,
           CAST(coalesce(wh.who_reports_count, 0) AS BIGINT) AS who_reports_count,
           va.vaccination_total_vaccinations, va.vaccination_fully_vaccinated_rate,
           va.vaccination_last_vaccination_report,
           CAST(coalesce(tr.restrictions_total_restrictions, 0) AS BIGINT) AS restrictions_total_restrictions,
           tr.restrictions_first_restriction, tr.restrictions_last_restriction,
           coalesce(ec.ecdc_rows, 0) AS ecdc_rows, coalesce(va.vaccination_rows, 0) AS vaccination_rows
    FROM req LEFT JOIN jhu USING (name_key) LEFT JOIN ec USING (name_key) LEFT JOIN wh USING (name_key)
             LEFT JOIN va USING (name_key) LEFT JOIN tr USING (name_key)
), avail AS (
    SELECT 'jhu' AS source, CAST(count(*) FILTER (WHERE jhu_max_cases IS NOT NULL) AS BIGINT) AS countries_with_data FROM base
    UNION ALL SELECT 'ecdc', count(*) FILTER (WHERE ecdc_rows > 0) FROM base
    UNION ALL SELECT 'who', count(*) FILTER (WHERE who_reports_count > 0) FROM base
    UNION ALL SELECT 'vaccination', count(*) FILTER (WHERE vaccination_rows > 0) FROM base
    UNION ALL SELECT 'restrictions', count(*) FILTER (WHERE restrictions_total_restrictions > 0) FROM base
), quality AS (
    SELECT source, countries_with_data,
           CASE WHEN (SELECT count(*) FROM req) > 0
                THEN CAST(countries_with_data AS DOUBLE) / (SELECT count(*) FROM req) * 100.0 ELSE 0.0 END AS p
    FROM avail
), rated AS (
SELECT source, CAST(countries_with_data AS BIGINT) AS countries_with_data,
       round_even(p * 100, 0) / 100 AS coverage_percentage,
       CASE WHEN p >= 90 THEN 'excellent' WHEN p >= 80 THEN 'good' WHEN p >= 60 THEN 'fair'
            WHEN p >= 40 THEN 'poor' ELSE 'very_poor' END AS quality_rating,
       CASE WHEN p < 50 THEN 'Low coverage for ' || upper(source) || ' data source (' || printf('%.1f', round_even(p * 10, 0) / 10)
                             || '%). Consider alternative sources or different time period.'
            WHEN p < 80 THEN 'Moderate coverage for ' || upper(source) || ' data source (' || printf('%.1f', round_even(p * 10, 0) / 10)
                             || '%). Results may be incomplete for some countries.' END AS recommendation
FROM quality
), a AS (SELECT avg(coverage_percentage) AS a FROM rated)
SELECT round_even(a * 100, 0) / 100 AS average_coverage,
       CASE WHEN a >= 90 THEN 'excellent' WHEN a >= 80 THEN 'good' WHEN a >= 60 THEN 'fair'
            WHEN a >= 40 THEN 'poor' ELSE 'very_poor' END AS rating,
       CASE WHEN a > 80 THEN 'high' WHEN a > 60 THEN 'moderate' ELSE 'low' END AS data_completeness
FROM a
