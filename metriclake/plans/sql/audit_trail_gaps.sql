-- runs whose log, manifest and raw rows contradict each other: stated independently in DuckDB SQL.
WITH runs AS (
    SELECT run_id FROM run_log UNION SELECT run_id FROM source_manifest UNION SELECT _run_id FROM tower_readings
),
done AS (
    SELECT run_id, coalesce((SELECT list(l.stage) FROM run_log l WHERE l.run_id = r.run_id AND l.status = 'SUCCESS'), []) AS stages
    FROM runs r
),
facts AS (
    SELECT run_id,
        (SELECT m.status FROM source_manifest m WHERE m.run_id = r.run_id
         ORDER BY m.event_timestamp_utc DESC, m.status = 'RUNNING' LIMIT 1) AS last_event,
        run_id IN (SELECT run_id FROM source_manifest WHERE status = 'SUCCESS') AS claimed,
        run_id IN (SELECT run_id FROM source_manifest WHERE status = 'FAILED') AS failed,
        run_id IN (SELECT run_id FROM run_log WHERE status = 'FAILED') AS failure_logged,
        run_id IN (SELECT run_id FROM run_log WHERE status = 'SUCCESS' AND stage = 'bronze') AS ingested,
        run_id IN (SELECT run_id FROM run_log WHERE status = 'SUCCESS' AND stage = 'monitoring') AS monitored,
        run_id IN (SELECT _run_id FROM tower_readings) AS has_rows,
        list_filter(['bronze', 'silver', 'gold-hourly', 'gold-daily', 'monitoring'], lambda s: NOT list_contains(stages, s)) AS missing
    FROM done r
),
found AS (
    SELECT run_id,
        list_filter([
            CASE WHEN last_event = 'RUNNING' THEN 'outcome_missing' END,
            CASE WHEN claimed AND len(missing) > 0 THEN 'stage_log_missing' END,
            CASE WHEN monitored AND last_event IS NOT NULL AND NOT claimed THEN 'success_unrecorded' END,
            CASE WHEN failed AND NOT failure_logged THEN 'failure_unlogged' END,
            CASE WHEN ingested AND NOT has_rows THEN 'raw_rows_missing' END,
            CASE WHEN has_rows AND NOT ingested THEN 'raw_rows_unlogged' END
        ], lambda x: x IS NOT NULL) AS findings,
        CASE WHEN claimed THEN missing ELSE [] END AS missing_stages
    FROM facts
)
SELECT * FROM found WHERE len(findings) > 0
