-- latest success: stated independently in DuckDB SQL.
SELECT source_sha256,
    arg_max(source_path, (event_timestamp_utc, run_id, source_path)) AS source_path,
    arg_max(processing_date, (event_timestamp_utc, run_id, source_path)) AS processing_date,
    arg_max(run_id, (event_timestamp_utc, run_id, source_path)) AS run_id,
    max(event_timestamp_utc) AS event_timestamp_utc
FROM (SELECT DISTINCT * FROM source_manifest WHERE status = 'SUCCESS')
GROUP BY source_sha256
