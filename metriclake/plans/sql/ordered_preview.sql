-- ordered preview: stated independently in DuckDB SQL.
SELECT _ingestion_date, _run_id, region, tower_id, "timestamp"
FROM tower_readings
ORDER BY _ingestion_date NULLS FIRST, _run_id NULLS FIRST, region NULLS FIRST, tower_id NULLS FIRST, "timestamp" NULLS FIRST
LIMIT 20
