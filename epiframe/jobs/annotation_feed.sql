-- The 100 newest notes of the main dashboard with their age at 2026-01-01 00:00:00.
WITH l AS (
    SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id ASC) AS INTEGER) AS position,
           id, author, text, created_at,
           (epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(created_at)) // 1000000 AS s
    FROM annotations WHERE dashboard_id = 'covid_dashboard'
    ORDER BY position LIMIT 100
)
SELECT position, id, author, text, created_at,
       CASE WHEN s < 60 THEN 'just now'
            WHEN s < 3600 THEN CAST(s // 60 AS VARCHAR) || 'm ago'
            WHEN s < 86400 THEN CAST(s // 3600 AS VARCHAR) || 'h ago'
            ELSE CAST(s // 86400 AS VARCHAR) || 'd ago' END AS age
FROM l
