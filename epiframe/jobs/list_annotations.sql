-- The 100 newest notes of the main dashboard, ties by id.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id ASC) AS INTEGER) AS position,
       id, dashboard_id, author, text, tags, created_at
FROM annotations WHERE dashboard_id = 'covid_dashboard'
ORDER BY position LIMIT 100
