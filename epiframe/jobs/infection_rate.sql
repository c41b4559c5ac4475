-- Confirmed cases of all days per 100,000 for named countries with a 2021 mortality row.
WITH day_max AS (
    SELECT country_region, date, max(cases) AS cases
    FROM case_series
    WHERE upper(case_type) = 'DEATHS' AND date >= DATE '2021-01-01' AND date < DATE '2022-01-01'
    GROUP BY 1, 2
), inc AS (
    SELECT country_region,
           greatest(coalesce(cases - lag(cases) OVER (PARTITION BY country_region ORDER BY date), 0), 0) AS inc
    FROM day_max
), yearly AS (
    SELECT country_region AS country, CAST(coalesce(sum(inc), 0) AS BIGINT) AS deaths FROM inc GROUP BY 1
), dim AS (
    SELECT country, CASE WHEN isfinite(gdp_per_capita) THEN gdp_per_capita END AS gdp_per_capita,
           CAST(population AS BIGINT) AS population
    FROM country_stats
), base AS (
    SELECT y.country, y.deaths, d.gdp_per_capita, d.population,
           CAST(y.deaths AS DOUBLE) * CAST(100000 AS DOUBLE) / CAST(d.population AS DOUBLE) AS deaths_per_100k
    FROM yearly y JOIN dim d ON y.country = d.country
    WHERE y.deaths >= 0 AND d.gdp_per_capita > 0 AND d.population > 0
), trimmed AS (
    SELECT regexp_replace(country_region,
        '^[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS t
    FROM case_series WHERE country_region IS NOT NULL
), req AS (
    SELECT upper(t) AS name_key,
           coalesce(min(t) FILTER (WHERE t <> upper(t) AND t <> lower(t)), min(t)) AS country
    FROM trimmed WHERE t <> '' GROUP BY upper(t)
), mort AS (
    SELECT upper(country) AS name_key, population FROM base
    WHERE upper(country) IN (SELECT name_key FROM req) AND population > 0
), conf_day AS (
    SELECT upper(country_region) AS name_key, date, max(cases) AS cases
    FROM case_series
    WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' AND cases IS NOT NULL
      AND upper(case_type) = 'CONFIRMED'
    GROUP BY 1, 2
), conf_inc AS (
    SELECT name_key,
           greatest(coalesce(cases - lag(cases) OVER (PARTITION BY name_key ORDER BY date), 0), 0) AS inc
    FROM conf_day
), conf AS (SELECT name_key, sum(inc) AS v FROM conf_inc GROUP BY 1)
SELECT req.country, CAST(coalesce(conf.v, 0) AS BIGINT) AS confirmed, mort.population,
       CAST(coalesce(conf.v, 0) AS DOUBLE) * CAST(100000 AS DOUBLE) / CAST(mort.population AS DOUBLE) AS infections_per_100k
FROM req JOIN mort USING (name_key) LEFT JOIN conf USING (name_key)
