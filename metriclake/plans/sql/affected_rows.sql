-- affected rows: stated independently in DuckDB SQL.
WITH n AS (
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
d AS (
    SELECT *, count(*) OVER (PARTITION BY _run_id, region_trimmed, tower_id, "timestamp") AS key_rows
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
r AS (SELECT arg_max(_run_id, (_processed_timestamp_utc, _run_id)) AS rid FROM tower_readings),
dates AS (SELECT DISTINCT event_date FROM n WHERE _run_id = (SELECT rid FROM r) AND event_date IS NOT NULL)
SELECT _run_id, tower_id, region, "timestamp", data_volume_mb, _processed_timestamp_utc, event_date
FROM n WHERE event_date IN (SELECT event_date FROM dates)
