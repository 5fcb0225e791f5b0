-- content aliases: stated independently in DuckDB SQL.
WITH p AS (
    SELECT DISTINCT h, p FROM (
        SELECT sha256(content) AS h, path AS p FROM landing_files
        UNION ALL
        SELECT source_sha256, source_path FROM source_manifest
    )
)
SELECT h AS source_sha256, CAST(count(*) AS BIGINT) AS path_count, list_sort(list(p)) AS paths
FROM p GROUP BY h HAVING count(*) >= 2
