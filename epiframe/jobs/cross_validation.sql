-- Agreement of the sources on each country's case total.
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
), vals AS (
    SELECT country,
           CASE WHEN jhu_max_cases > 0 THEN jhu_max_cases END AS jhu,
           CASE WHEN ecdc_total_cases > 0 THEN ecdc_total_cases END AS ecdc,
           CASE WHEN who_total_cases > 0 THEN who_total_cases END AS who
    FROM base
), stats AS (
    SELECT *, (jhu IS NOT NULL)::INT + (ecdc IS NOT NULL)::INT + (who IS NOT NULL)::INT AS n,
           (coalesce(jhu, 0)::DOUBLE + coalesce(ecdc, 0)::DOUBLE + coalesce(who, 0)::DOUBLE)
             / ((jhu IS NOT NULL)::INT + (ecdc IS NOT NULL)::INT + (who IS NOT NULL)::INT) AS m
    FROM vals
    WHERE (jhu IS NOT NULL)::INT + (ecdc IS NOT NULL)::INT + (who IS NOT NULL)::INT >= 2
), agree AS (
    SELECT *, sqrt((coalesce(pow(jhu::DOUBLE - m, 2), 0) + coalesce(pow(ecdc::DOUBLE - m, 2), 0)
                    + coalesce(pow(who::DOUBLE - m, 2), 0)) / n) AS sd
    FROM stats
), agreed AS (SELECT *, sd / m * 100.0 AS cv FROM agree)
SELECT country, CAST(n AS INTEGER) AS sources_available, CAST(jhu AS BIGINT) AS jhu, CAST(ecdc AS BIGINT) AS ecdc,
       CAST(who AS BIGINT) AS who,
       round_even(m * 100, 0) / 100 AS mean, round_even(sd * 100, 0) / 100 AS std_deviation,
       round_even(cv * 100, 0) / 100 AS coefficient_of_variation,
       CASE WHEN cv <= 5 THEN 'very_consistent' WHEN cv <= 15 THEN 'consistent'
            WHEN cv <= 30 THEN 'moderately_consistent' ELSE 'inconsistent' END AS consistency_rating
FROM agreed
