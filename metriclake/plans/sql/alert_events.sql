-- alert events: stated independently in DuckDB SQL.
WITH d AS (SELECT DISTINCT * FROM run_log),
a AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, stage
        ORDER BY started_timestamp_utc, completed_timestamp_utc, status, details_json) AS attempt
    FROM d
),
f AS (
    SELECT *, max(CASE WHEN status = 'FAILED' THEN 1 ELSE 0 END) OVER (
        PARTITION BY run_id, stage ORDER BY attempt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS failed_before
    FROM a
),
e AS (
    SELECT run_id, stage, CAST(attempt AS INTEGER) AS attempt,
        CASE WHEN status = 'FAILED' THEN 'FAILED' ELSE 'RECOVERED' END AS status,
        CASE WHEN status = 'FAILED' THEN coalesce(error_message, 'Task completed with status FAILED') ELSE 'Succeeded on attempt ' || attempt END AS message,
        completed_timestamp_utc AS event_timestamp_utc
    FROM f
    WHERE status = 'FAILED' OR (status = 'SUCCESS' AND attempt > 1 AND failed_before = 1)
)
SELECT run_id, stage, attempt, status, message,
    '[' || status || '] tower-kpi-medallion / ' || stage || ': ' || message AS text, event_timestamp_utc
FROM e
