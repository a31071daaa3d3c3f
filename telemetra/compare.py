"""Comparing a Spark result with a DuckDB result as multisets of rounded rows."""

from __future__ import annotations

import math
import os
from collections import Counter

TABLES = [
    "sensor_readings", "sensor_messages", "operational_logs", "log_lines", "maintenance_records",
    "asset_registry_changes", "engine_cycles", "engine_truth", "fleet_alerts", "alert_actions",
    "alert_subscriptions", "prediction_log",
]


def duckdb_result(sql: str, data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normal(v, digits: int = 6):
    """A hashable, rounded form of a value; NaN and null compare as themselves."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if hasattr(v, "asDict"):
        return normal(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((normal(k), normal(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def rows_of_spark(df, cols):
    return [tuple(normal(r[c]) for c in cols) for r in df.select(*cols).collect()]


def _close(x, y) -> bool:
    """Equal, or floats equal within rounding at the 6th decimal (half-way cases round apart)."""
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y))
    return x == y


def _text_key(row) -> tuple:
    return tuple("" if isinstance(v, float) else str(v) for v in row)


def differences(spark_rows, duck_rows, limit: int = 5):
    """Rows only in one side; exact matches first, then pairs equal within rounding."""
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    if only_a and len(only_a) == len(only_b) and len(only_a) <= 10_000:
        rest_b = sorted(only_b, key=_text_key)
        unmatched = []
        for r in sorted(only_a, key=_text_key):
            hit = next((i for i, o in enumerate(rest_b) if _close(r, o)), None)
            if hit is None:
                unmatched.append(r)
            else:
                rest_b.pop(hit)
        only_a, only_b = unmatched, rest_b
    return only_a[:limit], only_b[:limit]
