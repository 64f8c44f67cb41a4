"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "event_topic", "trade_topic", "order_item_topic", "note_topic", "tracking_topic",
    "text_lines", "dictionary_terms", "metric_points", "purchase_orders", "purchase_order_lines",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, sql: str, base_dir: str, rel_tol: float = 1e-9):
    """The Spark frame and the SQL give the same multiset of rows (floats to 1e-6 abs)."""
    cols, expected = duckdb_rows(sql, base_dir)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    act = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    assert len(act) == len(exp), f"{len(act)} rows, expected {len(exp)}"
    for a, e in zip(act, exp):
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(
                    x, y, rel_tol=rel_tol, abs_tol=1e-6), (a, e)
            else:
                assert x == y, (a, e)
