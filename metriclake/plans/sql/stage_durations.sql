-- stage durations: stated independently in DuckDB SQL.
WITH d AS (
    SELECT DISTINCT * FROM run_log
), s AS (
    SELECT stage, status, (epoch_us(completed_timestamp_utc) - epoch_us(started_timestamp_utc)) / 1e6 AS sec FROM d
)
SELECT stage, status, CAST(count(*) AS BIGINT) AS attempts, avg(sec) AS mean_seconds, max(sec) AS max_seconds,
    quantile_disc(sec, 0.5) AS p50_seconds
FROM s GROUP BY stage, status
