-- first publication of every feed and date: stated independently in DuckDB SQL.
WITH events AS (
    SELECT DISTINCT *, CASE WHEN contains(source_path, '/')
        THEN left(source_path, length(source_path) - instr(reverse(source_path), '/')) ELSE '' END AS feed
    FROM source_manifest
),
days AS (
    SELECT feed, CAST(unnest(generate_series(DATE '2026-09-01', DATE '2026-10-26', INTERVAL 1 DAY)) AS DATE) AS processing_date
    FROM (SELECT DISTINCT feed FROM events)
),
published AS (
    SELECT d.*, (SELECT min(event_timestamp_utc) FROM events e
                 WHERE e.feed = d.feed AND e.processing_date = d.processing_date AND status = 'SUCCESS') AS published_utc
    FROM days d
)
SELECT feed, processing_date, published_utc,
    CAST(floor((epoch_us(published_utc) - epoch_us(CAST(processing_date AS TIMESTAMP) + INTERVAL 26 HOUR)) / 1000000) AS BIGINT)
        AS delay_seconds,
    CASE WHEN published_utc IS NOT NULL THEN 'PUBLISHED' ELSE coalesce(
        (SELECT status FROM events e WHERE e.feed = p.feed AND e.processing_date = p.processing_date
         ORDER BY event_timestamp_utc DESC, status = 'FAILED' DESC LIMIT 1), 'NOT_RUN') END AS status,
    (SELECT count(*) FROM events e WHERE e.feed = p.feed AND e.processing_date = p.processing_date AND status = 'FAILED'
        AND (published_utc IS NULL OR event_timestamp_utc < published_utc)) AS failed_attempts,
    (SELECT stage FROM run_log l WHERE status = 'FAILED' AND (published_utc IS NULL OR completed_timestamp_utc < published_utc)
        AND l.run_id IN (SELECT run_id FROM events e WHERE e.feed = p.feed AND e.processing_date = p.processing_date)
     ORDER BY completed_timestamp_utc DESC, stage DESC LIMIT 1) AS blocking_stage
FROM published p
