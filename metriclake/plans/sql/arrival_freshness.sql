-- arrival freshness: stated independently in DuckDB SQL.
WITH f AS (
    SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS name,
        path, length, modification_time
    FROM landing_files
),
grid AS (
    SELECT folder, CAST(t.d AS DATE) AS processing_date
    FROM (SELECT DISTINCT folder FROM f) CROSS JOIN generate_series(DATE '2026-09-01', DATE '2026-10-26', INTERVAL 1 DAY) t(d)
),
m AS (
    SELECT g.folder, g.processing_date, count(f.path) AS match_count,
        any_value(f.path) AS path, any_value(f.length) AS length, any_value(f.modification_time) AS modification_time
    FROM grid g LEFT JOIN f
      ON f.folder = g.folder AND f.name = 'tower_metrics_' || strftime(g.processing_date, '%Y%m%d') || '.csv'
    GROUP BY g.folder, g.processing_date
)
SELECT folder, processing_date,
    CASE WHEN match_count = 1 THEN modification_time END AS arrival,
    CASE WHEN match_count = 1 THEN CAST(floor((epoch_us(modification_time)
        - epoch_us(CAST(processing_date AS TIMESTAMP) + INTERVAL 26 HOUR)) / 1e6) AS BIGINT) END AS delay_seconds,
    CASE WHEN match_count = 0 THEN 'MISSING'
         WHEN epoch_us(modification_time) <= epoch_us(CAST(processing_date AS TIMESTAMP) + INTERVAL 32 HOUR) THEN 'ON_TIME'
         ELSE 'LATE' END AS status
FROM m
