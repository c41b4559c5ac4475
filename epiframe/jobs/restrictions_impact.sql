-- Correlation of notice counts with mean daily cases, totals and availability flags.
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
SELECT CAST(count(*) AS BIGINT) AS countries_analyzed,
       CASE WHEN regr_count(avg_daily_cases, restrictions_count) >= 2 THEN
           regr_sxy(avg_daily_cases, restrictions_count)
           / sqrt(nullif(regr_sxx(avg_daily_cases, restrictions_count) * regr_syy(avg_daily_cases, restrictions_count), 0))
       END AS correlation,
       avg(restrictions_count) AS avg_restrictions_per_country,
       CAST(coalesce(sum(restrictions_count), 0) AS BIGINT) AS total_restrictions,
       CAST(coalesce(sum(total_new_cases), 0) AS BIGINT) AS total_new_cases,
       (SELECT count(*) > 0 FROM travel_restrictions WHERE published BETWEEN DATE '1000-01-01' AND DATE '9999-12-31') AS restrictions_data_available,
       (SELECT count(*) > 0 FROM who_reports WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' AND cases_new IS NOT NULL) AS cases_data_available
FROM rb
