-- Silver changes between two times: stated independently in DuckDB SQL.
WITH states(state, until) AS (
    VALUES ('before', TIMESTAMP '2026-10-15 00:00:00'), ('after', TIMESTAMP '2026-11-01 00:00:00')
),
all_n AS (
    SELECT *,
        trim(region, ' ') AS region_trimmed,
        CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
             THEN make_timestamp("timestamp" * 1000000) END AS event_timestamp_utc,
        CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
             THEN make_timestamp(("timestamp" - ((("timestamp" % 3600) + 3600) % 3600)) * 1000000) END AS event_hour_utc,
        CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
             THEN CAST(make_timestamp("timestamp" * 1000000) AS DATE) END AS event_date
    FROM tower_readings
),
n AS (
    SELECT * FROM all_n JOIN states ON _processed_timestamp_utc::TIMESTAMP < until
),
d AS (
    SELECT *, count(*) OVER (PARTITION BY state, _run_id, region_trimmed, tower_id, "timestamp") AS key_rows
    FROM n
),
c AS (
    SELECT *,
        list_filter([
            CASE WHEN NOT _file_name_valid THEN 'invalid_file_name' END,
            CASE WHEN _corrupt_record IS NOT NULL THEN 'corrupt_csv_record' END,
            CASE WHEN tower_id IS NULL THEN 'tower_id_null' END,
            CASE WHEN tower_id <= 0 THEN 'tower_id_non_positive' END,
            CASE WHEN region_trimmed IS NULL OR length(region_trimmed) = 0 THEN 'region_null_or_blank' END,
            CASE WHEN "timestamp" IS NULL THEN 'timestamp_null' END,
            CASE WHEN event_timestamp_utc IS NULL THEN 'timestamp_unparseable' END,
            CASE WHEN signal_strength IS NULL THEN 'signal_strength_null' END,
            CASE WHEN isnan(signal_strength) OR signal_strength < -140 OR signal_strength > -20
                 THEN 'signal_strength_out_of_range' END,
            CASE WHEN data_volume_mb IS NULL THEN 'data_volume_mb_null' END,
            CASE WHEN data_volume_mb < 0 THEN 'data_volume_mb_negative' END,
            CASE WHEN key_rows > 1 THEN 'duplicate_business_key' END
        ], lambda x: x IS NOT NULL) AS errors,
        list_filter([
            CASE WHEN event_date <> _file_date THEN 'event_date_differs_from_filename_date' END
        ], lambda x: x IS NOT NULL) AS warnings
    FROM d
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY state, region_trimmed, tower_id, "timestamp"
        ORDER BY _processed_timestamp_utc DESC, _run_id DESC) AS rn
    FROM c
),
silver AS (
    SELECT state, until, region_trimmed AS region, tower_id, "timestamp", signal_strength, data_volume_mb,
        event_timestamp_utc, event_hour_utc, event_date, _run_id, _file_date,
        CASE WHEN len(warnings) > 0 THEN 'VALID_WITH_WARNING' ELSE 'VALID' END AS _quality_status
    FROM ranked
    WHERE rn = 1 AND len(errors) = 0
)
SELECT coalesce(b.region, a.region) AS region, coalesce(b.tower_id, a.tower_id) AS tower_id,
    coalesce(b."timestamp", a."timestamp") AS "timestamp", coalesce(b.event_date, a.event_date) AS event_date,
    CASE WHEN b.region IS NULL THEN 'ADDED' WHEN a.region IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_type,
    b.data_volume_mb AS before_volume, a.data_volume_mb AS after_volume,
    b.signal_strength AS before_signal, a.signal_strength AS after_signal,
    b._run_id AS before_run_id, a._run_id AS after_run_id
FROM (SELECT * FROM silver WHERE state = 'before') b
FULL JOIN (SELECT * FROM silver WHERE state = 'after') a
    ON a.region = b.region AND a.tower_id = b.tower_id AND a."timestamp" = b."timestamp"
WHERE a.region IS NULL OR b.region IS NULL
    OR a.data_volume_mb <> b.data_volume_mb OR a.signal_strength <> b.signal_strength
