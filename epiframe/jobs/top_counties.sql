-- The ten county snapshots with the most cases.
SELECT CAST(row_number() OVER (ORDER BY cases DESC NULLS FIRST, county ASC NULLS LAST, deaths ASC NULLS LAST,
           cases_per_100k ASC NULLS LAST, death_rate ASC NULLS LAST, population ASC NULLS LAST,
           last_update_date ASC NULLS LAST) AS INTEGER) AS rank,
       county, cases, deaths, cases_per_100k, death_rate, population, last_update_date
FROM rki_counties
WHERE last_update_date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' AND cases IS NOT NULL
ORDER BY rank
LIMIT 10
