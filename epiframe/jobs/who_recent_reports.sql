-- The 20 most recent WHO rows, with the number of WHO rows in range.
WITH s AS (SELECT * FROM who_reports WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31')
SELECT CAST(row_number() OVER (ORDER BY date DESC NULLS FIRST, total_cases DESC NULLS FIRST, country ASC NULLS LAST, cases_new ASC NULLS LAST, deaths ASC NULLS LAST, deaths_new ASC NULLS LAST, transmission_classification ASC NULLS LAST, days_since_last_reported_case ASC NULLS LAST) AS INTEGER) AS position,
       country, date, total_cases, cases_new, deaths, deaths_new, transmission_classification,
       days_since_last_reported_case, (SELECT CAST(count(*) AS BIGINT) FROM s) AS total_records
FROM s
ORDER BY position
LIMIT 20
