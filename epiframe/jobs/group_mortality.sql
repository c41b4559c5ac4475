-- 2021 death rates for the countries of the 'all' group, positioned in name order.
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
), req AS (
    SELECT upper(t) AS name_key, max(position) AS position
    FROM (SELECT regexp_replace(country,
              '^[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS t,
                 row_number() OVER (ORDER BY country) AS position
          FROM country_groups WHERE group_name = 'all') g
    WHERE t <> '' GROUP BY upper(t)
)
SELECT CAST(req.position AS INTEGER) AS position, base.country, base.deaths, base.population,
       round_even(base.gdp_per_capita * 1000, 0) / 1000 AS gdp_per_capita,
       round_even(base.deaths_per_100k * 1000, 0) / 1000 AS deaths_per_100k
FROM base JOIN req ON upper(base.country) = req.name_key
