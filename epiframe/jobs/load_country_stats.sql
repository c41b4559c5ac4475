-- The country documents as (country, GDP per head, population), non-finite GDP as null.
SELECT country, CASE WHEN isfinite(gdp_per_capita) THEN gdp_per_capita END AS gdp_per_capita,
       CAST(population AS BIGINT) AS population
FROM country_stats
