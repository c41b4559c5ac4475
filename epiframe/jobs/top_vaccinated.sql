-- The 15 countries with the highest full-vaccination rate on their newest row.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY country_region ORDER BY date DESC NULLS FIRST, total_vaccinations DESC NULLS FIRST, country_region ASC NULLS LAST, people_vaccinated ASC NULLS LAST, people_fully_vaccinated ASC NULLS LAST, daily_vaccinations ASC NULLS LAST, total_vaccinations_per_hundred ASC NULLS LAST, people_vaccinated_per_hundred ASC NULLS LAST, people_fully_vaccinated_per_hundred ASC NULLS LAST, daily_vaccinations_per_million ASC NULLS LAST, vaccines ASC NULLS LAST) AS rn
        FROM vaccinations WHERE country_region IS NOT NULL
    ) WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY people_fully_vaccinated_per_hundred DESC, country_region ASC) AS INTEGER) AS rank,
       *
FROM latest
WHERE people_fully_vaccinated_per_hundred IS NOT NULL
ORDER BY rank
LIMIT 15
