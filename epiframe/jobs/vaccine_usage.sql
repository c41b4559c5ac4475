-- The ten most mentioned vaccine products, counted once per row naming them.
WITH tokens AS (
    SELECT regexp_replace(unnest(string_split(vaccines, ',')),
        '^[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS vaccine
    FROM vaccinations WHERE vaccines IS NOT NULL AND vaccines <> ''
)
SELECT vaccine, CAST(count(*) AS BIGINT) AS mentions
FROM tokens GROUP BY vaccine
ORDER BY mentions DESC, vaccine ASC
LIMIT 10
