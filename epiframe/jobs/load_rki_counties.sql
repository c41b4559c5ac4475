-- County snapshots with county and update date present; non-finite rates become null.
SELECT county, cases, deaths,
       CASE WHEN isfinite(cases_per_100k) THEN cases_per_100k END AS cases_per_100k,
       CASE WHEN isfinite(death_rate) THEN death_rate END AS death_rate,
       population, last_update_date
FROM rki_counties WHERE county IS NOT NULL AND last_update_date IS NOT NULL
