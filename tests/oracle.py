"""Compare a Spark query with its DuckDB reference statement over the same tables."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["stock_feed", "forex_feed", "nasdaq_companies", "stock_distributions",
          "forex_channels"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        items = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x.asDict() if hasattr(x, "asDict") else x) for x in items)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, _dt.date):
        return _dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        items = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x.asDict() if hasattr(x, "asDict") else x) for x in items)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-6, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return str(a) == str(b) if type(a) is not type(b) else a == b


def compare(spark_df, sql: str, folder: str, key: list[str],
            ignore: tuple[str, ...] = ()) -> tuple[bool, str]:
    """True when both sides have the same rows on the shared columns (floats within 1e-6)."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, folder)
    cols = [c for c in got.columns if c not in ignore]
    missing = [c for c in cols if c not in want.columns]
    if missing:
        return False, f"oracle lacks columns {missing}"
    if len(got) != len(want):
        return False, f"row count {len(got)} != oracle {len(want)}"
    g = sorted(_rows(got, cols), key=lambda r: _sort_key([r[cols.index(k)] for k in key]))
    w = sorted(_rows(want, cols), key=lambda r: _sort_key([r[cols.index(k)] for k in key]))
    for a, b in zip(g, w):
        if not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first difference: {a} vs {b}"
    return True, f"{len(got)} rows match"
