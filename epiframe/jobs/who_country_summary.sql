-- WHO totals per exact country name, first ten names in binary order.
SELECT country,
       CAST(coalesce(max(total_cases), 0) AS BIGINT) AS total_cases,
       CAST(coalesce(max(deaths), 0) AS BIGINT) AS deaths,
       CAST(coalesce(sum(cases_new), 0) AS BIGINT) AS cases_new,
       CAST(coalesce(sum(deaths_new), 0) AS BIGINT) AS deaths_new
FROM who_reports
WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' AND country IS NOT NULL
GROUP BY country
ORDER BY country
LIMIT 10
