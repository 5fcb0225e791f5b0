-- tower availability: stated independently in DuckDB SQL.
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
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY region_trimmed, tower_id, "timestamp"
        ORDER BY _processed_timestamp_utc DESC, _run_id DESC) AS rn
    FROM c
),
silver AS (
    SELECT region_trimmed AS region, tower_id, "timestamp", signal_strength, data_volume_mb,
        event_timestamp_utc, event_hour_utc, event_date, _run_id, _file_date,
        CASE WHEN len(warnings) > 0 THEN 'VALID_WITH_WARNING' ELSE 'VALID' END AS _quality_status
    FROM ranked
    WHERE rn = 1 AND len(errors) = 0
),
active AS (SELECT DISTINCT region, tower_id, event_date FROM silver WHERE event_date IS NOT NULL),
calendar AS (
    SELECT DISTINCT unnest(generate_series((SELECT min(event_date) FROM active), (SELECT max(event_date) FROM active), INTERVAL 1 DAY))::DATE AS event_date
),
days AS (
    SELECT DISTINCT a.region, c.event_date
    FROM calendar c JOIN active a ON c.event_date BETWEEN a.event_date AND a.event_date + 28
),
expected AS (
    SELECT DISTINCT d.region, d.event_date, a.tower_id
    FROM days d JOIN active a
      ON a.region = d.region AND a.event_date BETWEEN d.event_date - 28 AND d.event_date - 1
),
silent AS (
    SELECT e.* FROM expected e
    WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.region = e.region AND a.event_date = e.event_date
                      AND a.tower_id = e.tower_id)
)
SELECT d.region, d.event_date,
    CAST((SELECT count(*) FROM expected e WHERE e.region = d.region AND e.event_date = d.event_date) AS BIGINT)
        AS expected_towers,
    CAST((SELECT count(*) FROM active a WHERE a.region = d.region AND a.event_date = d.event_date) AS BIGINT)
        AS active_towers,
    CAST((SELECT count(*) FROM silent s WHERE s.region = d.region AND s.event_date = d.event_date) AS BIGINT)
        AS silent_towers
FROM days d
