-- The ten airlines with most travel notices, with notice totals.
WITH s AS (SELECT * FROM travel_restrictions WHERE published BETWEEN DATE '1000-01-01' AND DATE '9999-12-31'),
top AS (
    SELECT airline, CAST(count(*) AS BIGINT) AS restrictions_count
    FROM s WHERE airline IS NOT NULL GROUP BY airline
    ORDER BY restrictions_count DESC, airline ASC LIMIT 10
)
SELECT airline, restrictions_count,
       (SELECT CAST(count(*) AS BIGINT) FROM s) AS total_restrictions,
       (SELECT CAST(count(DISTINCT country) AS BIGINT) FROM s) AS countries_with_restrictions
FROM top
