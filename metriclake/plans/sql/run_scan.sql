-- run scan: stated independently in DuckDB SQL.
WITH r AS (SELECT arg_max(_run_id, (_processed_timestamp_utc, _run_id)) AS rid FROM tower_readings)
SELECT _run_id, _ingestion_date, tower_id, region, "timestamp", signal_strength, data_volume_mb
FROM tower_readings WHERE _run_id = (SELECT rid FROM r)
