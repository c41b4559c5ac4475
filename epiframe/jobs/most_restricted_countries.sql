-- The ten exact country strings with most travel notices.
SELECT country, CAST(count(*) AS BIGINT) AS restrictions_count
FROM travel_restrictions
WHERE published BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' AND country IS NOT NULL
GROUP BY country
ORDER BY restrictions_count DESC, country ASC
LIMIT 10
