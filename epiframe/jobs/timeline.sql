-- Every ECDC day with the same day's vaccination figures.
WITH tl AS (
    SELECT e.country_region AS country, e.date, e.cases, e.deaths,
           CAST(coalesce(e.cases_since_prev_day, 0) AS BIGINT) AS new_cases,
           CAST(coalesce(e.deaths_since_prev_day, 0) AS BIGINT) AS new_deaths,
           v.total_vaccinations, v.people_fully_vaccinated, v.daily_vaccinations
    FROM (SELECT * FROM ecdc_global WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31') e
    LEFT JOIN (SELECT * FROM vaccinations WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31') v
      ON e.country_region = v.country_region AND e.date = v.date
)
SELECT * FROM tl ORDER BY date, country
