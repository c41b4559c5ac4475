-- Documents after applying the highest-seq update per exact country, with the action taken.
WITH u AS (SELECT DISTINCT ON (seq) * FROM country_stat_updates),
last AS (
    SELECT country, arg_max(gdp_per_capita, seq) AS g, arg_max(population, seq) AS p FROM u GROUP BY country
)
SELECT coalesce(c.country, last.country) AS country,
       CASE WHEN last.country IS NOT NULL THEN last.g ELSE c.gdp_per_capita END AS gdp_per_capita,
       CAST(CASE WHEN last.country IS NOT NULL THEN last.p ELSE c.population END AS BIGINT) AS population,
       CASE WHEN c.country IS NULL THEN 'inserted'
            WHEN last.country IS NULL THEN 'untouched'
            WHEN c.gdp_per_capita IS NOT DISTINCT FROM last.g AND c.population IS NOT DISTINCT FROM last.p THEN 'matched'
            ELSE 'modified' END AS action
FROM country_stats c FULL OUTER JOIN last ON c.country = last.country
