-- Row count, the largest newest-row total, and distinct countries with vaccination data.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY country_region ORDER BY date DESC NULLS FIRST, total_vaccinations DESC NULLS FIRST, country_region ASC NULLS LAST, people_vaccinated ASC NULLS LAST, people_fully_vaccinated ASC NULLS LAST, daily_vaccinations ASC NULLS LAST, total_vaccinations_per_hundred ASC NULLS LAST, people_vaccinated_per_hundred ASC NULLS LAST, people_fully_vaccinated_per_hundred ASC NULLS LAST, daily_vaccinations_per_million ASC NULLS LAST, vaccines ASC NULLS LAST) AS rn
        FROM vaccinations WHERE country_region IS NOT NULL
    ) WHERE rn = 1
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM vaccinations) AS total_records,
       (SELECT CAST(coalesce(max(coalesce(total_vaccinations, 0)), 0) AS BIGINT) FROM latest) AS total_vaccinations_worldwide,
       (SELECT CAST(count(DISTINCT country_region) AS BIGINT) FROM vaccinations) AS countries_with_data
