-- WHO rows per non-null transmission class.
SELECT transmission_classification, CAST(count(*) AS BIGINT) AS reports
FROM who_reports
WHERE date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31' AND transmission_classification IS NOT NULL
GROUP BY 1
