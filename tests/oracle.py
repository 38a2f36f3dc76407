"""Compare a Spark result with the same question asked of DuckDB.

The store's Parquet tables are registered in DuckDB as views under their own
names; the SQL states what a job returns, independently of how the job
computes it.
"""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "observations",
    "claim_weeks",
    "indicator_files",
    "areas",
    "nowcast_inputs",
    "series_catalog",
)


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
        return v.date() if v.hour == v.minute == v.second == 0 and v.microsecond == 0 else v
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "date") and type(v).__name__ == "datetime" and v.hour == v.minute == v.second == 0:
        return v.date()
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return (
            isinstance(a, list)
            and isinstance(b, list)
            and len(a) == len(b)
            and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
        )
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def rows_of(df: pd.DataFrame, columns, key):
    out = {}
    for rec in df[list(columns)].itertuples(index=False, name=None):
        rec = tuple(_norm(v) for v in rec)
        k = tuple(rec[list(columns).index(c)] for c in key)
        assert k not in out, f"key {k} appears twice"
        out[k] = rec
    return out


def assert_same(spark_df, base_dir: str, sql: str, key, rel: float = 1e-9, abs_: float = 1e-9):
    """Spark rows equal DuckDB rows on ``key``, values within tolerance."""
    got = spark_df.toPandas()
    want = duck(base_dir, sql)
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    g = rows_of(got, columns, key)
    w = rows_of(want, columns, key)
    missing = set(w) - set(g)
    extra = set(g) - set(w)
    assert not missing and not extra, f"missing {sorted(missing)[:5]} extra {sorted(extra)[:5]}"
    bad = []
    for k, row in w.items():
        other = g[k]
        for c, a, b in zip(columns, other, row):
            if not _close(a, b, rel, abs_):
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} differing cells, first: {bad[:5]}"
    return len(w)
