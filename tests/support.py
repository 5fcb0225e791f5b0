"""Helpers for comparing a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Iterable

import duckdb

SATURATED = 1e12

TABLES = ("tower_readings", "landing_files", "run_log", "source_manifest")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bytes):
        return value.hex()
    return value


def _sort_key(row: tuple):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.5g}")))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, (int,)):
            out.append((1, float(v)))
        else:
            out.append((3, str(v)))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        if abs(a) >= SATURATED and abs(b) >= SATURATED:
            # A zero MAD scores +-1e12; float noise can turn it into a tiny MAD instead.
            return (a > 0) == (b > 0)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def normalise(rows: Iterable[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def compare(spark_rows: list[tuple], oracle_rows: list[tuple], rel: float = 1e-7) -> str | None:
    """None when the two multisets of rows agree, else a short description of the first difference."""
    a, b = normalise(spark_rows), normalise(oracle_rows)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if not _close(x, y, rel):
            return f"row {i} differs:\n  spark  {x}\n  oracle {y}"
    return None
