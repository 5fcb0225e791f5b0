-- run partition sink: stated independently in DuckDB SQL.
WITH last AS (
    SELECT _run_id, arg_max(_ingestion_date, (_processed_timestamp_utc, _ingestion_date)) AS day
    FROM tower_readings GROUP BY _run_id
)
SELECT t._run_id, t._ingestion_date, t.tower_id, t.region, t."timestamp", t.data_volume_mb
FROM tower_readings t JOIN last l ON l._run_id = t._run_id AND l.day = t._ingestion_date
