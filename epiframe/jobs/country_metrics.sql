-- Eleven metrics per exact ECDC country name.
WITH e AS (
    SELECT country_region AS country, max(cases) AS total_cases, max(deaths) AS total_deaths,
           max(population) AS population,
           CAST(coalesce(sum(cases_since_prev_day), 0) AS BIGINT) AS new_cases_period,
           CAST(coalesce(sum(deaths_since_prev_day), 0) AS BIGINT) AS new_deaths_period
    FROM ecdc_global WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' GROUP BY 1
), v AS (
    SELECT country_region,
           max(CASE WHEN isfinite(people_fully_vaccinated_per_hundred) THEN people_fully_vaccinated_per_hundred END) AS vaccination_rate,
           max(total_vaccinations) AS total_vaccinations
    FROM vaccinations WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' GROUP BY 1
), n AS (
    SELECT country AS notice_country, count(*) AS restrictions_count
    FROM travel_restrictions WHERE published BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' GROUP BY 1
), cm AS (
    SELECT e.country, e.total_cases, e.total_deaths, e.population, e.new_cases_period, e.new_deaths_period,
           v.vaccination_rate, v.total_vaccinations,
           CAST(coalesce(n.restrictions_count, 0) AS BIGINT) AS restrictions_count,
           CASE WHEN e.population > 0 THEN CAST(e.total_cases AS DOUBLE) * 100000.0 / CAST(e.population AS DOUBLE) ELSE 0.0 END AS cases_per_100k,
           CASE WHEN e.population > 0 THEN CAST(e.total_deaths AS DOUBLE) * 100000.0 / CAST(e.population AS DOUBLE) ELSE 0.0 END AS deaths_per_100k,
           CASE WHEN e.total_cases > 0 THEN CAST(e.total_deaths AS DOUBLE) * 100.0 / CAST(e.total_cases AS DOUBLE) ELSE 0.0 END AS case_fatality_rate
    FROM e LEFT JOIN v ON upper(e.country) = upper(v.country_region)
           LEFT JOIN n ON upper(e.country) = upper(n.notice_country)
)
SELECT * FROM cm
