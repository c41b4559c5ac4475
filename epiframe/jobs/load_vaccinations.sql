-- Vaccination rows with country and date present; non-finite rates become null.
SELECT country_region, date, total_vaccinations, people_vaccinated, people_fully_vaccinated, daily_vaccinations,
       CASE WHEN isfinite(total_vaccinations_per_hundred) THEN total_vaccinations_per_hundred END AS total_vaccinations_per_hundred,
       CASE WHEN isfinite(people_vaccinated_per_hundred) THEN people_vaccinated_per_hundred END AS people_vaccinated_per_hundred,
       CASE WHEN isfinite(people_fully_vaccinated_per_hundred) THEN people_fully_vaccinated_per_hundred END AS people_fully_vaccinated_per_hundred,
       CASE WHEN isfinite(daily_vaccinations_per_million) THEN daily_vaccinations_per_million END AS daily_vaccinations_per_million,
       vaccines
FROM vaccinations WHERE country_region IS NOT NULL AND date IS NOT NULL
