-- The 50 most recent ECDC rows, with the number of ECDC rows in range.
WITH s AS (SELECT * FROM ecdc_global WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31')
SELECT CAST(row_number() OVER (ORDER BY date DESC NULLS FIRST, cases DESC NULLS FIRST, country_region ASC NULLS LAST, deaths ASC NULLS LAST, cases_since_prev_day ASC NULLS LAST, deaths_since_prev_day ASC NULLS LAST, population ASC NULLS LAST) AS INTEGER) AS position,
       country_region, date, cases, deaths, cases_since_prev_day, deaths_since_prev_day, population,
       (SELECT CAST(count(*) AS BIGINT) FROM s) AS total_records
FROM s
ORDER BY position
LIMIT 50
