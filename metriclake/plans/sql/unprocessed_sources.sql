-- unprocessed sources: stated independently in DuckDB SQL.
WITH f AS (SELECT path, sha256(content) AS h FROM landing_files),
l AS (
    SELECT source_sha256, arg_max(status, (event_timestamp_utc,
        CASE status WHEN 'SUCCESS' THEN 3 WHEN 'FAILED' THEN 2 WHEN 'RUNNING' THEN 1 ELSE 0 END)) AS last_status
    FROM source_manifest GROUP BY source_sha256
)
SELECT f.path, f.h AS source_sha256, l.last_status
FROM f LEFT JOIN l ON l.source_sha256 = f.h
WHERE f.h NOT IN (SELECT source_sha256 FROM source_manifest WHERE status = 'SUCCESS')
