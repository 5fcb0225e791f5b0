-- manifest latest status: stated independently in DuckDB SQL.
WITH m AS (
    SELECT DISTINCT *, CASE status WHEN 'SUCCESS' THEN 3 WHEN 'FAILED' THEN 2 WHEN 'RUNNING' THEN 1 ELSE 0 END AS rank
    FROM source_manifest
),
s AS (
    SELECT source_sha256, arg_max(status, (event_timestamp_utc, rank)) AS last_status,
        max(event_timestamp_utc) AS last_event_utc,
        CAST(count(*) FILTER (WHERE status = 'RUNNING') AS BIGINT) AS attempts,
        bool_or(status = 'SUCCESS') AS ever_succeeded,
        CAST(count(DISTINCT source_path) AS BIGINT) AS paths
    FROM m GROUP BY source_sha256
)
SELECT source_sha256, last_status, last_event_utc, attempts, ever_succeeded, last_status = 'RUNNING' AS open_claim, paths
FROM s
