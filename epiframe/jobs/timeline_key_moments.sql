-- First case, death and vaccination dates and daily peaks per country.
WITH tl AS (
    SELECT e.country_region AS country, e.date, e.cases, e.deaths,
           CAST(coalesce(e.cases_since_prev_day, 0) AS BIGINT) AS new_cases,
           CAST(coalesce(e.deaths_since_prev_day, 0) AS BIGINT) AS new_deaths,
           v.total_vaccinations, v.people_fully_vaccinated, v.daily_vaccinations
    FROM (SELECT * FROM ecdc_global WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31') e
    LEFT JOIN (SELECT * FROM vaccinations WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31') v
      ON e.country_region = v.country_region AND e.date = v.date
), km AS (
    SELECT country,
           min(date) FILTER (WHERE cases > 0) AS first_case_date,
           CAST(max(new_cases) FILTER (WHERE new_cases > 0) AS BIGINT) AS peak_daily_cases,
           min(date) FILTER (WHERE new_cases > 0 AND new_cases = pc) AS peak_daily_cases_date,
           min(date) FILTER (WHERE deaths > 0) AS first_death_date,
           CAST(max(new_deaths) FILTER (WHERE new_deaths > 0) AS BIGINT) AS peak_daily_deaths,
           min(date) FILTER (WHERE new_deaths > 0 AND new_deaths = pd) AS peak_daily_deaths_date,
           min(date) FILTER (WHERE total_vaccinations > 0) AS first_vaccination_date
    FROM (SELECT *, max(new_cases) OVER (PARTITION BY country) AS pc,
                 max(new_deaths) OVER (PARTITION BY country) AS pd FROM tl)
    GROUP BY country
)
SELECT * FROM km
