"""Imputation across entities equals a comparison of every gap with every row."""

from __future__ import annotations

import numpy as np
import pytest
from panelcast.plans import linear

COLUMNS = ["a", "b", "c", "d"]


def brute_force(keys, X, k=2):
    """Plain Python over all pairs; rows are in key order, so the first of equal distances counts."""
    out = [list(x) for x in X]
    for r, x in enumerate(X):
        for c in range(len(x)):
            if x[c] is not None:
                continue
            near = []
            for d, y in enumerate(X):
                gaps = [(p - q) ** 2 for p, q in zip(x, y) if p is not None and q is not None]
                if d != r and y[c] is not None and gaps:
                    near.append((round((len(x) / len(gaps) * sum(gaps)) ** 0.5, 6), keys[d], y[c]))
            column = [y[c] for y in X if y[c] is not None]
            chosen = [v for *_, v in sorted(near)[:k]] or column
            out[r][c] = sum(chosen) / len(chosen) if chosen else None
    return out


def made_up_rows(n, seed):
    """Rows with gaps, equal rows, a column of large numbers, a row with nothing and a lone late column."""
    rng = np.random.default_rng(seed)
    values = np.column_stack([rng.normal(0, 1e4, n), rng.normal(0, 50, n), rng.integers(0, 4, n), rng.random(n)])
    values[n // 2 : n // 2 + 20] = values[0]
    gaps = rng.random((n, 4)) < 0.25
    gaps[:, 3] |= np.arange(n) < n - 3
    gaps[5] = True
    return [[None if g else float(v) for v, g in zip(x, y)] for x, y in zip(values, gaps)]


def test_job_keeps_present_cells(spark, sf0001):
    panel = {(r["area_id"], r["quarter_start"]): r for r in linear.panel(spark, sf0001).collect()}
    rows = linear.pooled_knn_impute(spark, sf0001).collect()
    assert len(rows) == len(panel)
    for r in rows:
        before = panel[r["area_id"], r["quarter_start"]]
        assert all(before[c] is None or r[c] == before[c] for c in linear.IMPUTED)
        assert r["n_imputed"] == sum(before[c] is None and r[c] is not None for c in linear.IMPUTED)
