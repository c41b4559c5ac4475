-- Notice counts and span beside WHO new-case totals, per exact country.
WITH n AS (
    SELECT country, count(*) AS restrictions_count, min(published) AS first_restriction_date,
           max(published) AS last_restriction_date
    FROM travel_restrictions WHERE published BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' GROUP BY country
), w AS (
    SELECT country, CAST(sum(cases_new) AS BIGINT) AS total_new_cases, avg(cases_new) AS avg_daily_cases,
           max(date) AS last_report_date
    FROM who_reports WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' AND cases_new IS NOT NULL GROUP BY country
), rb AS (
    SELECT n.country, CAST(n.restrictions_count AS BIGINT) AS restrictions_count, n.first_restriction_date,
           n.last_restriction_date, w.total_new_cases, w.avg_daily_cases, w.last_report_date
    FROM n JOIN w USING (country)
)
SELECT * FROM rb
