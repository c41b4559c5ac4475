-- New deaths of all days for every country of the 'all' group.
WITH req AS (
    SELECT upper(t) AS name_key, arg_min(t, position) AS country
    FROM (SELECT regexp_replace(country,
              '^[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS t,
                 row_number() OVER (ORDER BY country) AS position
          FROM country_groups WHERE group_name = 'all') g
    WHERE t <> '' GROUP BY upper(t)
), day_max AS (
    SELECT upper(country_region) AS name_key, date, max(cases) AS cases
    FROM case_series
    WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' AND cases IS NOT NULL
      AND upper(case_type) = 'DEATHS' AND upper(country_region) IN (SELECT name_key FROM req)
    GROUP BY 1, 2
), inc AS (
    SELECT name_key,
           greatest(coalesce(cases - lag(cases) OVER (PARTITION BY name_key ORDER BY date), 0), 0) AS inc
    FROM day_max
), totals AS (SELECT name_key, sum(inc) AS value FROM inc GROUP BY 1)
SELECT req.country, 'deaths' AS case_type, DATE '1000-01-01' AS date_from, DATE '9999-12-31' AS date_to,
       CAST(coalesce(value, 0) AS BIGINT) AS value
FROM req LEFT JOIN totals USING (name_key)
