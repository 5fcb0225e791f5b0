-- duplicates in run: stated independently in DuckDB SQL.
SELECT _run_id, trim(region, ' ') AS region, tower_id, "timestamp", CAST(count(*) AS BIGINT) AS key_count
FROM tower_readings
GROUP BY _run_id, trim(region, ' '), tower_id, "timestamp"
HAVING count(*) > 1
