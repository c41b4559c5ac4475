-- Daily increments of every counter series.
WITH day_max AS (
    SELECT country_region, upper(case_type) AS case_type, date, max(cases) AS cumulative
    FROM case_series WHERE cases IS NOT NULL GROUP BY 1, 2, 3
)
SELECT country_region, case_type, date, CAST(cumulative AS BIGINT) AS cumulative,
       CAST(greatest(coalesce(cumulative - lag(cumulative) OVER (
           PARTITION BY country_region, case_type ORDER BY date), 0), 0) AS BIGINT) AS increment
FROM day_max
