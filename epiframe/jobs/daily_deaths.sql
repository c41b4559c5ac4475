-- Daily new deaths in 2021 for every country the case series names.
WITH names AS (
    SELECT DISTINCT upper(regexp_replace(country_region,
        '^[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')) AS name_key
    FROM case_series WHERE country_region IS NOT NULL
), day_max AS (
    SELECT country_region, date, max(cases) AS cases
    FROM case_series
    WHERE upper(case_type) = 'DEATHS' AND date >= DATE '2021-01-01' AND date < DATE '2022-01-01'
      AND cases IS NOT NULL
      AND upper(country_region) IN (SELECT name_key FROM names WHERE name_key <> '')
    GROUP BY country_region, date
)
SELECT country_region AS country, date,
       CAST(greatest(coalesce(cases - lag(cases) OVER (PARTITION BY country_region ORDER BY date), 0), 0) AS BIGINT) AS deaths
FROM day_max
