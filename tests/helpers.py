"""Comparison of Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("model_log", "coupon_offers", "redemptions", "offline_profile", "online_profile",
          "drift_rules", "feature_slots", "text_lines", "delimited_lines")


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` over the folder's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo"):
        return _norm(pd.Timestamp(v))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted(((k, _norm(x)) for k, x in v.items()), key=repr))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(v):
    if isinstance(v, float):
        return repr(round(v, 4))
    if isinstance(v, tuple):
        return "(" + ",".join(_sort_key(x) for x in v) + ")"
    return repr(v)


def _rows(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)),
                  key=_sort_key)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-6) -> None:
    """Order-insensitive comparison of a Spark result with a pandas table."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = _rows(got), _rows(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    bad = [(x, y) for x, y in zip(g, e) if not _close(x, y, tol)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
