"""DuckDB statements of what queries return, one ``.sql`` file per query.

The files in ``sql/`` are independent restatements of the queries' results
over the same tables registered as DuckDB views under their table names.
The test suite compares each query with its SQL.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("metriclake.plans") / "sql"
    return {
        item.name[: -len(".sql")]: item.read_text()
        for item in sorted(folder.iterdir(), key=lambda p: p.name)
        if item.name.endswith(".sql")
    }
