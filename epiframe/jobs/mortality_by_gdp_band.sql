-- Mean rounded 2021 death rate of every named country in three GDP-per-head bands.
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
), rows AS (
    SELECT round_even(gdp_per_capita * 1000, 0) / 1000 AS gdp,
           round_even(deaths_per_100k * 1000, 0) / 1000 AS rate
    FROM base WHERE upper(country) IN (SELECT name_key FROM req)
), bands(band_order, band) AS (
    VALUES (1, 'GDP < $10k'), (2, '$10k–$30k'), (3, '>$30k')
), banded AS (
    SELECT CASE WHEN gdp < 10000 THEN 'GDP < $10k' WHEN gdp < 30000 THEN '$10k–$30k' ELSE '>$30k' END AS band, rate
    FROM rows
)
SELECT CAST(b.band_order AS INTEGER) AS band_order, b.band,
       CAST(count(banded.rate) AS BIGINT) AS countries, avg(banded.rate) AS avg_deaths_per_100k
FROM bands b LEFT JOIN banded ON b.band = banded.band
GROUP BY b.band_order, b.band
ORDER BY b.band_order
