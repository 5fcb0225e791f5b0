-- run outcomes: stated independently in DuckDB SQL.
WITH d AS (SELECT DISTINCT * FROM run_log),
a AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, stage
        ORDER BY started_timestamp_utc, completed_timestamp_utc, status, details_json) AS attempt
    FROM d
),
s AS (
    SELECT run_id, CAST(max(attempt) AS INTEGER) AS attempts,
        CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed_attempts,
        count(*) FILTER (WHERE status <> 'SKIPPED') AS not_skipped,
        max(started_timestamp_utc) FILTER (WHERE status = 'FAILED') AS last_failure,
        max(started_timestamp_utc) FILTER (WHERE stage = 'monitoring' AND status = 'SUCCESS') AS last_success,
        min(started_timestamp_utc) AS first_started, max(completed_timestamp_utc) AS last_completed
    FROM a GROUP BY run_id
)
SELECT run_id, attempts, failed_attempts,
    CASE WHEN not_skipped = 0 THEN 'SKIPPED'
         WHEN last_success IS NOT NULL AND (last_failure IS NULL OR last_success > last_failure) THEN 'SUCCESS'
         ELSE 'FAILED' END AS final_status,
    first_started, last_completed
FROM s
