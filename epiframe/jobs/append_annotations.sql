-- Accepted posted notes: one per submission, trimmed, defaults filled, with a stable id.
WITH s AS (SELECT DISTINCT ON (submission_id) * FROM annotation_submissions),
t AS (
    SELECT submission_id, dashboard_id, regexp_replace(author, '^[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS author,
           regexp_replace(text, '^[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS text, tags, created_at
    FROM s WHERE submission_id IS NOT NULL
)
SELECT submission_id, substr(sha256('annotation-submission:' || CAST(submission_id AS VARCHAR)), 1, 24) AS id,
       coalesce(dashboard_id, 'covid_dashboard') AS dashboard_id, author, text, tags,
       coalesce(created_at, TIMESTAMP '2026-01-01 00:00:00') AS created_at
FROM t WHERE length(coalesce(author, '')) > 0 AND length(coalesce(text, '')) > 0
