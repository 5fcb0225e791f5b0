-- failed stages with error and recovery: stated independently in DuckDB SQL.
WITH log AS (
    SELECT DISTINCT * FROM run_log
),
dates AS (
    SELECT run_id, max(CASE WHEN json_valid(details_json) AND regexp_full_match(details_json ->> 'processing_date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_cast(details_json ->> 'processing_date' AS DATE) END) AS processing_date
    FROM log GROUP BY run_id
),
failed AS (
    SELECT run_id, stage, count(*) AS failures, min(completed_timestamp_utc) AS first_failed_utc,
        max(started_timestamp_utc) AS last_started
    FROM log WHERE status = 'FAILED' GROUP BY run_id, stage
),
last AS (
    SELECT * FROM log WHERE status = 'FAILED'
    QUALIFY row_number() OVER (PARTITION BY run_id, stage ORDER BY started_timestamp_utc DESC, completed_timestamp_utc DESC,
        error_type DESC NULLS LAST, error_message DESC NULLS LAST) = 1
)
SELECT f.run_id, f.stage, d.processing_date, f.failures, f.first_failed_utc, l.error_type, l.error_message,
    (SELECT min(s.completed_timestamp_utc) FROM log s WHERE s.run_id = f.run_id AND s.stage = f.stage AND s.status = 'SUCCESS'
        AND s.started_timestamp_utc > f.last_started) AS recovered_utc,
    (SELECT max_by(s.run_id, (s.completed_timestamp_utc, s.run_id)) FROM log s WHERE s.stage = 'monitoring' AND s.status = 'SUCCESS'
        AND s.completed_timestamp_utc < f.first_failed_utc) AS last_successful_run
FROM failed f JOIN last l USING (run_id, stage) JOIN dates d USING (run_id)
