-- batch profile: stated independently in DuckDB SQL.
WITH k AS (
    SELECT *, trim(region, ' ') AS region_trimmed,
        count(*) OVER (PARTITION BY _run_id, trim(region, ' '), tower_id, "timestamp") AS key_rows
    FROM tower_readings
)
SELECT _run_id, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(DISTINCT region_trimmed) AS BIGINT) AS distinct_regions,
    CAST(count(DISTINCT tower_id) AS BIGINT) AS distinct_towers,
    CAST(count(*) FILTER (WHERE tower_id IS NULL) AS BIGINT) AS null_tower_id,
    CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS null_region,
    CAST(count(*) FILTER (WHERE "timestamp" IS NULL) AS BIGINT) AS null_timestamp,
    CAST(count(*) FILTER (WHERE signal_strength IS NULL) AS BIGINT) AS null_signal,
    CAST(count(*) FILTER (WHERE data_volume_mb IS NULL) AS BIGINT) AS null_volume,
    CAST(count(*) FILTER (WHERE key_rows > 1) AS BIGINT) AS duplicate_rows,
    CAST(count(*) FILTER (WHERE signal_strength IS NOT NULL AND (isnan(signal_strength)
        OR signal_strength < -140 OR signal_strength > -20)) AS BIGINT) AS signal_out_of_range,
    CAST(count(*) FILTER (WHERE data_volume_mb < 0) AS BIGINT) AS negative_volume
FROM k GROUP BY _run_id
