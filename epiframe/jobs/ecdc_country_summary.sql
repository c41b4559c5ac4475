-- ECDC totals, newest population and rates per 100,000 per exact country.
WITH s AS (
    SELECT *, row_number() OVER (PARTITION BY country_region ORDER BY (population IS NULL), date DESC NULLS FIRST, cases DESC NULLS FIRST, country_region ASC NULLS LAST, deaths ASC NULLS LAST, cases_since_prev_day ASC NULLS LAST, deaths_since_prev_day ASC NULLS LAST, population ASC NULLS LAST) AS pop_rank
    FROM ecdc_global WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' AND country_region IS NOT NULL
), agg AS (
    SELECT country_region,
           CAST(coalesce(max(cases), 0) AS BIGINT) AS cases,
           CAST(coalesce(max(deaths), 0) AS BIGINT) AS deaths,
           CAST(coalesce(sum(cases_since_prev_day), 0) AS BIGINT) AS cases_since_prev_day,
           CAST(coalesce(sum(deaths_since_prev_day), 0) AS BIGINT) AS deaths_since_prev_day,
           CAST(coalesce(max(population) FILTER (WHERE pop_rank = 1), 0) AS BIGINT) AS population
    FROM s GROUP BY country_region
)
SELECT *,
       CASE WHEN population > 0 AND cases <> 0 THEN
           round_even(CAST(cases AS DOUBLE) * CAST(100000 AS DOUBLE) / CAST(population AS DOUBLE) * 100, 0) / 100 END
           AS cases_per_100k,
       CASE WHEN population > 0 AND deaths <> 0 THEN
           round_even(CAST(deaths AS DOUBLE) * CAST(100000 AS DOUBLE) / CAST(population AS DOUBLE) * 100, 0) / 100 END
           AS deaths_per_100k
FROM agg
ORDER BY cases DESC, country_region ASC
