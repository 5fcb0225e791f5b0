-- retry failed run: stated independently in DuckDB SQL.
WITH failed AS (
    SELECT DISTINCT run_id FROM run_log WHERE status = 'FAILED'
),
pick AS (
    SELECT _run_id FROM tower_readings
    WHERE _run_id IN (SELECT run_id FROM failed)
    GROUP BY _run_id
    ORDER BY count(DISTINCT _ingestion_date) DESC, max(_processed_timestamp_utc) DESC, _run_id DESC
    LIMIT 1
),
r AS (SELECT * FROM tower_readings WHERE _run_id = (SELECT _run_id FROM pick)),
last AS (SELECT arg_max(_ingestion_date, (_processed_timestamp_utc, _ingestion_date)) AS day FROM r)
SELECT tower_id, region, "timestamp", signal_strength, data_volume_mb, _corrupt_record, _source_file, _file_date,
    _file_name_valid, _run_id, _ingestion_date
FROM r WHERE _ingestion_date = (SELECT day FROM last)
