-- settling of daily totals: stated independently in DuckDB SQL.
WITH states(state, until) AS (
    VALUES (1, 1), (2, 2), (3, 3), (7, 7), (14, 14), (28, 28), (0, 1000000)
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
    SELECT * FROM all_n JOIN states ON state = 0 OR _ingestion_date <= event_date + until::INTEGER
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
),
final AS (
    SELECT * FROM silver WHERE state = 0
),
pairs AS (
    SELECT coalesce(f.event_date, s.event_date) AS event_date, d.state AS days_after, s.region IS NOT NULL AS present,
        s.data_volume_mb AS volume,
        f.region IS NOT NULL AND s.region IS NOT NULL
            AND f.data_volume_mb = s.data_volume_mb AND f.signal_strength = s.signal_strength AS same
    FROM (SELECT * FROM states WHERE state > 0) d CROSS JOIN final f
    LEFT JOIN silver s ON s.state = d.state AND s.region = f.region AND s.tower_id = f.tower_id AND s."timestamp" = f."timestamp"
    UNION ALL
    SELECT s.event_date, s.state, TRUE, s.data_volume_mb, FALSE
    FROM silver s ANTI JOIN final f ON s.region = f.region AND s.tower_id = f.tower_id AND s."timestamp" = f."timestamp"
    WHERE s.state > 0
)
SELECT event_date, days_after::INTEGER AS days_after, count(*) FILTER (present) AS record_count,
    sum(volume) FILTER (present) AS total_data_volume_mb, bool_and(same) AS settled
FROM pairs WHERE event_date IN (SELECT event_date FROM final)
GROUP BY event_date, days_after
