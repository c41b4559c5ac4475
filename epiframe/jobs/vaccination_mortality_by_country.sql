-- Highest full-vaccination rate beside ECDC deaths per 100,000, per exact country.
WITH v AS (
    SELECT country_region AS country,
           max(CASE WHEN isfinite(people_fully_vaccinated_per_hundred) THEN people_fully_vaccinated_per_hundred END) AS vaccination_rate
    FROM vaccinations WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' GROUP BY 1
), e AS (
    SELECT country_region AS country, max(deaths) AS deaths, max(population) AS population
    FROM ecdc_global WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' AND deaths IS NOT NULL GROUP BY 1
), vm AS (
    SELECT v.country, v.vaccination_rate,
           CASE WHEN e.population > 0 THEN CAST(e.deaths AS DOUBLE) * 100000.0 / CAST(e.population AS DOUBLE) END AS deaths_per_100k,
           e.population
    FROM v JOIN e USING (country)
    WHERE v.vaccination_rate IS NOT NULL AND e.population > 0
)
SELECT * FROM vm
