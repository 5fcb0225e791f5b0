-- source fingerprint: stated independently in DuckDB SQL.
SELECT path, length, sha256(content) AS source_sha256 FROM landing_files
