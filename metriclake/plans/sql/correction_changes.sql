-- correction changes: stated independently in DuckDB SQL.
WITH v AS (
    SELECT trim(region, ' ') AS region, tower_id, "timestamp", _run_id, _processed_timestamp_utc,
        arg_min_null(data_volume_mb, (data_volume_mb IS NULL, signal_strength IS NULL, data_volume_mb, signal_strength)) AS vol,
        arg_min_null(signal_strength, (data_volume_mb IS NULL, signal_strength IS NULL, data_volume_mb, signal_strength)) AS sig
    FROM tower_readings
    GROUP BY trim(region, ' '), tower_id, "timestamp", _run_id, _processed_timestamp_utc
),
k AS (
    SELECT region, tower_id, "timestamp", CAST(count(*) AS BIGINT) AS version_count,
        arg_min_null(vol, (_processed_timestamp_utc, _run_id)) AS first_volume,
        arg_max_null(vol, (_processed_timestamp_utc, _run_id)) AS latest_volume,
        arg_min_null(sig, (_processed_timestamp_utc, _run_id)) AS first_signal,
        arg_max_null(sig, (_processed_timestamp_utc, _run_id)) AS latest_signal,
        arg_max_null(_run_id, (_processed_timestamp_utc, _run_id)) AS latest_run_id
    FROM v GROUP BY region, tower_id, "timestamp"
    HAVING count(DISTINCT _run_id) >= 2
)
SELECT *, (first_volume IS DISTINCT FROM latest_volume) OR (first_signal IS DISTINCT FROM latest_signal) AS changed
FROM k
