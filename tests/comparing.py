"""DuckDB over a folder of tables, and comparison of rows."""

from __future__ import annotations

import math

import duckdb

TABLES = ["sensor_messages", "message_archive", "sensor_registry", "reading_points", "window_rollups", "threshold_rules"]


def duckdb_over(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) - (v.utcoffset() or __import__("datetime").timedelta(0))
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_match(got: list[tuple], expected: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality of rows, floats compared with a relative tolerance."""
    if len(got) != len(expected):
        return False, f"row counts differ: {len(got)} vs {len(expected)}"
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                if not math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-9):
                    return False, f"{a} != {b}"
            elif x != y:
                return False, f"{a} != {b}"
    return True, ""
