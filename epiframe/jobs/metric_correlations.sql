-- Correlation of every ordered pair of the eleven country metrics.
WITH e AS (
    SELECT country_region AS country, max(cases) AS total_cases, max(deaths) AS total_deaths,
           max(population) AS population,
           CAST(coalesce(sum(cases_since_prev_day), 0) AS BIGINT) AS new_cases_period,
           CAST(coalesce(sum(deaths_since_prev_day), 0) AS BIGINT) AS new_deaths_period
    FROM ecdc_global WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' GROUP BY 1
), v AS (
    SELECT country_region,
           max(CASE WHEN isfinite(people_fully_vaccinated_per_hundred) THEN people_fully_vaccinated_per_hundred END) AS vaccination_rate,
           max(total_vaccinations) AS total_vaccinations
    FROM vaccinations WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' GROUP BY 1
), n AS (
    SELECT country AS notice_country, count(*) AS restrictions_count
    FROM travel_restrictions WHERE published BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' GROUP BY 1
), cm AS (
    SELECT e.country, e.total_cases, e.total_deaths, e.population, e.new_cases_period, e.new_deaths_period,
           v.vaccination_rate, v.total_vaccinations,
           CAST(coalesce(n.restrictions_count, 0) AS BIGINT) AS restrictions_count,
           CASE WHEN e.population > 0 THEN CAST(e.total_cases AS DOUBLE) * 100000.0 / CAST(e.population AS DOUBLE) ELSE 0.0 END AS cases_per_100k,
           CASE WHEN e.population > 0 THEN CAST(e.total_deaths AS DOUBLE) * 100000.0 / CAST(e.population AS DOUBLE) ELSE 0.0 END AS deaths_per_100k,
           CASE WHEN e.total_cases > 0 THEN CAST(e.total_deaths AS DOUBLE) * 100.0 / CAST(e.total_cases AS DOUBLE) ELSE 0.0 END AS case_fatality_rate
    FROM e LEFT JOIN v ON upper(e.country) = upper(v.country_region)
           LEFT JOIN n ON upper(e.country) = upper(n.notice_country)
), m(metric, i) AS (
    VALUES ('total_cases', 0), ('total_deaths', 1), ('population', 2), ('new_cases_period', 3),
           ('new_deaths_period', 4), ('vaccination_rate', 5), ('total_vaccinations', 6),
           ('restrictions_count', 7), ('cases_per_100k', 8), ('deaths_per_100k', 9), ('case_fatality_rate', 10)
), rowsid AS (SELECT row_number() OVER () AS rid, * FROM cm),
long AS (
    UNPIVOT (SELECT rid, CAST(total_cases AS DOUBLE) AS total_cases, CAST(total_deaths AS DOUBLE) AS total_deaths,
                    CAST(population AS DOUBLE) AS population, CAST(new_cases_period AS DOUBLE) AS new_cases_period,
                    CAST(new_deaths_period AS DOUBLE) AS new_deaths_period, CAST(vaccination_rate AS DOUBLE) AS vaccination_rate,
                    CAST(total_vaccinations AS DOUBLE) AS total_vaccinations,
                    CAST(restrictions_count AS DOUBLE) AS restrictions_count, cases_per_100k, deaths_per_100k,
                    case_fatality_rate FROM rowsid)
    ON COLUMNS(* EXCLUDE (rid)) INTO NAME metric VALUE v
), pairs AS (
    SELECT a.metric AS metric1, b.metric AS metric2,
           CASE WHEN regr_count(b.v, a.v) >= 2 THEN
               regr_sxy(b.v, a.v) / sqrt(nullif(regr_sxx(b.v, a.v) * regr_syy(b.v, a.v), 0)) END AS r
    FROM long a JOIN long b USING (rid)
    GROUP BY 1, 2
), corr AS (
    SELECT m1.metric AS metric1, m2.metric AS metric2, m1.i AS i1, m2.i AS i2, pairs.r,
           round_even(pairs.r * 10000, 0) / 10000 AS correlation
    FROM m m1 CROSS JOIN m m2
    LEFT JOIN pairs ON pairs.metric1 = m1.metric AND pairs.metric2 = m2.metric
)
SELECT metric1, metric2, correlation, CASE WHEN correlation IS NULL THEN 'undefined' WHEN abs(correlation) < 0.1 THEN 'negligible'
            WHEN abs(correlation) < 0.3 THEN 'weak' WHEN abs(correlation) < 0.5 THEN 'moderate'
            WHEN abs(correlation) < 0.7 THEN 'strong' ELSE 'very strong' END AS strength,
       (SELECT CAST(count(*) AS BIGINT) FROM cm) AS sample_size
FROM corr
