-- The 15 newest travel notices with cleaned coordinates, and the number of notices.
WITH s AS (SELECT * FROM travel_restrictions WHERE published BETWEEN DATE '1000-01-01' AND DATE '9999-12-31')
SELECT CAST(row_number() OVER (ORDER BY published DESC NULLS FIRST, country ASC NULLS LAST, airline ASC NULLS LAST, restriction_text ASC NULLS LAST, sources ASC NULLS LAST, lat ASC NULLS LAST, long ASC NULLS LAST) AS INTEGER) AS position,
       country, airline, restriction_text, published, sources,
       CASE WHEN isfinite(lat) THEN lat END AS lat,
       CASE WHEN isfinite(long) THEN long END AS long,
       (SELECT CAST(count(*) AS BIGINT) FROM s) AS total_restrictions
FROM s
ORDER BY position
LIMIT 15
