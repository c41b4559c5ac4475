-- Travel notices with country and publication date present; non-finite coordinates become null.
SELECT country, airline, restriction_text, published, sources,
       CASE WHEN isfinite(lat) THEN lat END AS lat, CASE WHEN isfinite(long) THEN long END AS long
FROM travel_restrictions WHERE country IS NOT NULL AND published IS NOT NULL
