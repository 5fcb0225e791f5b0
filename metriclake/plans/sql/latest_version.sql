-- latest version: stated independently in DuckDB SQL.
SELECT region, tower_id, "timestamp", _run_id, _processed_timestamp_utc
FROM (
    SELECT trim(region, ' ') AS region, tower_id, "timestamp", _run_id, _processed_timestamp_utc,
        row_number() OVER (PARTITION BY trim(region, ' '), tower_id, "timestamp"
                           ORDER BY _processed_timestamp_utc DESC, _run_id DESC) AS rn
    FROM tower_readings
) WHERE rn = 1
