-- anomaly reasons: stated independently in DuckDB SQL.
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
hourly AS (
    SELECT region, event_hour_utc, event_date,
        sum(data_volume_mb) AS total_data_volume_mb,
        avg(signal_strength) AS average_signal_strength,
        CAST(count(*) AS BIGINT) AS record_count,
        CAST(count(DISTINCT tower_id) AS BIGINT) AS distinct_tower_count
    FROM silver
    WHERE event_hour_utc IS NOT NULL
    GROUP BY region, event_hour_utc, event_date
),
h AS (
    SELECT *, CAST(hour(event_hour_utc) AS INTEGER) AS hour_of_day_utc FROM hourly
),
pts AS (
    SELECT t.region, t.event_hour_utc, b.event_hour_utc AS baseline_hour_utc,
        b.total_data_volume_mb AS v, b.average_signal_strength AS s,
        b.record_count AS r, b.distinct_tower_count AS w
    FROM h t JOIN h b
      ON b.region = t.region AND b.hour_of_day_utc = t.hour_of_day_utc
     AND b.event_date BETWEEN t.event_date - 28 AND t.event_date - 1
),
med AS (
    SELECT region, event_hour_utc, CAST(count(*) AS BIGINT) AS baseline_count,
        quantile_disc(v, 0.5) AS volume_median, quantile_disc(s, 0.5) AS signal_median,
        quantile_disc(r, 0.5) AS records_median, quantile_disc(w, 0.5) AS towers_median
    FROM pts GROUP BY region, event_hour_utc
),
mad AS (
    SELECT p.region, p.event_hour_utc,
        quantile_disc(abs(p.v - m.volume_median), 0.5) AS volume_mad,
        quantile_disc(abs(p.s - m.signal_median), 0.5) AS signal_mad,
        quantile_disc(abs(p.r - m.records_median), 0.5) AS records_mad,
        quantile_disc(abs(p.w - m.towers_median), 0.5) AS towers_mad
    FROM pts p JOIN med m USING (region, event_hour_utc)
    GROUP BY p.region, p.event_hour_utc
),
b AS (
    SELECT h.*, coalesce(med.baseline_count, 0) AS baseline_count,
        med.volume_median, med.signal_median, med.records_median, med.towers_median,
        mad.volume_mad, mad.signal_mad, mad.records_mad, mad.towers_mad
    FROM h LEFT JOIN med USING (region, event_hour_utc) LEFT JOIN mad USING (region, event_hour_utc)
),
z AS (
    SELECT *,
        CASE WHEN volume_median IS NULL THEN NULL
             WHEN volume_mad > 0 THEN 0.6745 * (CAST(total_data_volume_mb AS DOUBLE) - volume_median) / volume_mad
             WHEN abs(CAST(total_data_volume_mb AS DOUBLE) - volume_median) <= 1e-9 THEN 0.0
             WHEN CAST(total_data_volume_mb AS DOUBLE) - volume_median > 0 THEN 1e12 ELSE -1e12 END AS volume_robust_z,
        CASE WHEN signal_median IS NULL THEN NULL
             WHEN signal_mad > 0 THEN 0.6745 * (CAST(average_signal_strength AS DOUBLE) - signal_median) / signal_mad
             WHEN abs(CAST(average_signal_strength AS DOUBLE) - signal_median) <= 1e-9 THEN 0.0
             WHEN CAST(average_signal_strength AS DOUBLE) - signal_median > 0 THEN 1e12 ELSE -1e12 END AS signal_robust_z,
        CASE WHEN records_median IS NULL THEN NULL
             WHEN records_mad > 0 THEN 0.6745 * (CAST(record_count AS DOUBLE) - records_median) / records_mad
             WHEN abs(CAST(record_count AS DOUBLE) - records_median) <= 1e-9 THEN 0.0
             WHEN CAST(record_count AS DOUBLE) - records_median > 0 THEN 1e12 ELSE -1e12 END AS records_robust_z,
        CASE WHEN towers_median IS NULL THEN NULL
             WHEN towers_mad > 0 THEN 0.6745 * (CAST(distinct_tower_count AS DOUBLE) - towers_median) / towers_mad
             WHEN abs(CAST(distinct_tower_count AS DOUBLE) - towers_median) <= 1e-9 THEN 0.0
             WHEN CAST(distinct_tower_count AS DOUBLE) - towers_median > 0 THEN 1e12 ELSE -1e12 END AS towers_robust_z
    FROM b
),
r AS (
    SELECT *, list_filter([
        CASE WHEN abs(volume_robust_z) >= 6 THEN 'data_volume_deviation' END,
        CASE WHEN signal_robust_z <= -6 THEN 'signal_strength_degradation' END,
        CASE WHEN records_robust_z <= -6 THEN 'record_count_drop' END,
        CASE WHEN towers_robust_z <= -6 THEN 'active_tower_drop' END
    ], lambda x: x IS NOT NULL) AS anomaly_reasons
    FROM z
),
s AS (
    SELECT *, CASE WHEN baseline_count < 7 THEN 'INSUFFICIENT_HISTORY'
                   WHEN len(anomaly_reasons) > 0 THEN 'ANOMALY' ELSE 'PASS' END AS anomaly_status
    FROM r
)
SELECT region, event_hour_utc, baseline_count, anomaly_reasons FROM s
