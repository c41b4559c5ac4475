-- Reported days and total new deaths in 2021 per named country, 0 without data.
WITH trimmed AS (
    SELECT regexp_replace(country_region,
        '^[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS t
    FROM case_series WHERE country_region IS NOT NULL
), req AS (
    SELECT upper(t) AS name_key,
           coalesce(min(t) FILTER (WHERE t <> upper(t) AND t <> lower(t)), min(t)) AS country
    FROM trimmed WHERE t <> '' GROUP BY upper(t)
), day_max AS (
    SELECT country_region, date, max(cases) AS cases
    FROM case_series
    WHERE upper(case_type) = 'DEATHS' AND date >= DATE '2021-01-01' AND date < DATE '2022-01-01'
      AND cases IS NOT NULL AND upper(country_region) IN (SELECT name_key FROM req)
    GROUP BY country_region, date
), daily AS (
    SELECT country_region,
           greatest(coalesce(cases - lag(cases) OVER (PARTITION BY country_region ORDER BY date), 0), 0) AS deaths
    FROM day_max
), per_key AS (
    SELECT upper(country_region) AS name_key, count(*) AS days, sum(deaths) AS total_deaths
    FROM daily GROUP BY 1
)
SELECT req.country, CAST(2021 AS INTEGER) AS year,
       CAST(coalesce(days, 0) AS BIGINT) AS days,
       CAST(coalesce(total_deaths, 0) AS BIGINT) AS total_deaths
FROM req LEFT JOIN per_key USING (name_key)
