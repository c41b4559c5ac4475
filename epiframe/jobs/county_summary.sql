-- Totals and mean death rate over every county snapshot with a case count.
SELECT CAST(count(*) AS BIGINT) AS total_records,
       CAST(coalesce(sum(cases), 0) AS BIGINT) AS total_cases,
       CAST(coalesce(sum(deaths), 0) AS BIGINT) AS total_deaths,
       coalesce(round_even(avg(CASE WHEN isfinite(death_rate) THEN death_rate END) * 100, 0) / 100, 0.0)
           AS average_death_rate
FROM rki_counties
WHERE last_update_date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' AND cases IS NOT NULL
