-- Correlation and slope of deaths per 100,000 on vaccination rate across countries.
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
), s AS (
    SELECT count(*) AS n,
           CASE WHEN regr_count(deaths_per_100k, vaccination_rate) >= 3 THEN
               regr_sxy(deaths_per_100k, vaccination_rate)
               / sqrt(nullif(regr_sxx(deaths_per_100k, vaccination_rate) * regr_syy(deaths_per_100k, vaccination_rate), 0))
           END AS r,
           regr_sxy(deaths_per_100k, vaccination_rate) / nullif(regr_sxx(deaths_per_100k, vaccination_rate), 0) AS slope
    FROM vm
)
SELECT CAST(n AS BIGINT) AS countries_analyzed, r AS correlation_coefficient,
       CASE WHEN r IS NOT NULL THEN slope END AS slope,
       CASE WHEN r IS NULL THEN 'undefined' WHEN abs(r) < 0.1 THEN 'negligible' WHEN abs(r) < 0.3 THEN 'weak'
            WHEN abs(r) < 0.5 THEN 'moderate' WHEN abs(r) < 0.7 THEN 'strong' ELSE 'very strong' END AS correlation_strength,
       CASE WHEN r > 0 THEN 'positive' WHEN r < 0 THEN 'negative' ELSE 'no correlation' END AS relationship
FROM s
