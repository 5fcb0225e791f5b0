-- reconcile groups: stated independently in DuckDB SQL.
WITH early AS (SELECT * FROM tower_readings WHERE _processed_timestamp_utc < TIMESTAMPTZ '2026-10-15 00:00:00+00'),
n AS (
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
n_p AS (
    SELECT *,
        trim(region, ' ') AS region_trimmed,
        CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
             THEN make_timestamp("timestamp" * 1000000) END AS event_timestamp_utc,
        CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
             THEN make_timestamp(("timestamp" - ((("timestamp" % 3600) + 3600) % 3600)) * 1000000) END AS event_hour_utc,
        CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
             THEN CAST(make_timestamp("timestamp" * 1000000) AS DATE) END AS event_date
    FROM early
),
d_p AS (
    SELECT *, count(*) OVER (PARTITION BY _run_id, region_trimmed, tower_id, "timestamp") AS key_rows
    FROM n_p
),
c_p AS (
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
    FROM d_p
),
ranked_p AS (
    SELECT *, row_number() OVER (
        PARTITION BY region_trimmed, tower_id, "timestamp"
        ORDER BY _processed_timestamp_utc DESC, _run_id DESC) AS rn
    FROM c_p
),
silver_p AS (
    SELECT region_trimmed AS region, tower_id, "timestamp", signal_strength, data_volume_mb,
        event_timestamp_utc, event_hour_utc, event_date, _run_id, _file_date,
        CASE WHEN len(warnings) > 0 THEN 'VALID_WITH_WARNING' ELSE 'VALID' END AS _quality_status
    FROM ranked_p
    WHERE rn = 1 AND len(errors) = 0
),
mismatches AS (
    SELECT * FROM (SELECT 'hour' AS grain, coalesce(x.region, y.region) AS region, coalesce(x.g, y.g) AS group_start,
        list_filter([
            CASE WHEN y.g IS NULL THEN 'missing_in_gold' END,
            CASE WHEN x.g IS NULL THEN 'missing_in_silver' END,
            CASE WHEN x.g IS NOT NULL AND y.g IS NOT NULL AND ((x.v IS NULL) <> (y.v IS NULL) OR x.v <> y.v AND abs(x.v - y.v) > 1e-6) THEN 'volume_sum' END,
            CASE WHEN x.g IS NOT NULL AND y.g IS NOT NULL AND ((x.s IS NULL) <> (y.s IS NULL) OR x.s <> y.s AND abs(x.s - y.s) > 1e-6) THEN 'signal_mean' END,
            CASE WHEN x.g IS NOT NULL AND y.g IS NOT NULL AND x.r IS DISTINCT FROM y.r THEN 'record_count' END,
            CASE WHEN x.g IS NOT NULL AND y.g IS NOT NULL AND x.w IS DISTINCT FROM y.w THEN 'tower_count' END
        ], lambda z: z IS NOT NULL) AS reasons
    FROM (SELECT region, event_hour_utc AS g, sum(data_volume_mb) AS v, avg(signal_strength) AS s,
        count(*) AS r, count(DISTINCT tower_id) AS w FROM silver WHERE event_hour_utc IS NOT NULL GROUP BY region, event_hour_utc) x
    FULL OUTER JOIN (SELECT region, event_hour_utc AS g, sum(data_volume_mb) AS v, avg(signal_strength) AS s,
        count(*) AS r, count(DISTINCT tower_id) AS w FROM silver_p WHERE event_hour_utc IS NOT NULL GROUP BY region, event_hour_utc) y
      ON x.region IS NOT DISTINCT FROM y.region AND x.g = y.g) WHERE len(reasons) > 0
    UNION ALL
    SELECT * FROM (SELECT 'day' AS grain, coalesce(x.region, y.region) AS region, coalesce(x.g, y.g) AS group_start,
        list_filter([
            CASE WHEN y.g IS NULL THEN 'missing_in_gold' END,
            CASE WHEN x.g IS NULL THEN 'missing_in_silver' END,
            CASE WHEN x.g IS NOT NULL AND y.g IS NOT NULL AND ((x.v IS NULL) <> (y.v IS NULL) OR x.v <> y.v AND abs(x.v - y.v) > 1e-6) THEN 'volume_sum' END,
            CASE WHEN x.g IS NOT NULL AND y.g IS NOT NULL AND ((x.s IS NULL) <> (y.s IS NULL) OR x.s <> y.s AND abs(x.s - y.s) > 1e-6) THEN 'signal_mean' END,
            CASE WHEN x.g IS NOT NULL AND y.g IS NOT NULL AND x.r IS DISTINCT FROM y.r THEN 'record_count' END,
            CASE WHEN x.g IS NOT NULL AND y.g IS NOT NULL AND x.w IS DISTINCT FROM y.w THEN 'tower_count' END
        ], lambda z: z IS NOT NULL) AS reasons
    FROM (SELECT region, CAST(event_date AS TIMESTAMP) AS g, sum(data_volume_mb) AS v, avg(signal_strength) AS s,
        count(*) AS r, count(DISTINCT tower_id) AS w FROM silver WHERE event_date IS NOT NULL GROUP BY region, event_date) x
    FULL OUTER JOIN (SELECT region, CAST(event_date AS TIMESTAMP) AS g, sum(data_volume_mb) AS v, avg(signal_strength) AS s,
        count(*) AS r, count(DISTINCT tower_id) AS w FROM silver_p WHERE event_date IS NOT NULL GROUP BY region, event_date) y
      ON x.region IS NOT DISTINCT FROM y.region AND x.g = y.g) WHERE len(reasons) > 0
)
SELECT grain, region, group_start, reasons FROM mismatches
