"""Filling an area's gaps from its nearest quarters. The values are made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np

from panelcast.operators import impute


def _filled_one_by_one(X, k):
    """The rules of the module, cell by cell."""
    out, present = X.copy(), ~np.isnan(X)
    for r, c in np.argwhere(~present):
        shared = (present & present[r]).sum(axis=1)
        donors = [i for i in range(len(X)) if i != r and present[i, c] and shared[i]]
        square = {i: np.nansum((X[i] - X[r]) ** 2) * X.shape[1] / shared[i] for i in donors}
        nearest = sorted(donors, key=lambda i: (square[i], i))[:k]
        out[r, c] = X[nearest, c].mean() if nearest else np.nanmean(X[:, c])
    return out


def test_the_gaps_of_a_long_history_are_filled_together(monkeypatch):
    random = np.random.default_rng(0)
    X = random.integers(0, 9, (200, 5)).astype(float)
    X[np.arange(200), random.integers(0, 5, 200)] = np.nan
    X[7] = np.nan  # shares nothing with any other row
    calls, distances = [], impute._distances
    monkeypatch.setattr(impute, "_distances", lambda *args: calls.append(1) or distances(*args))
    np.testing.assert_allclose(impute.knn_fill(X, 2), _filled_one_by_one(X, 2))
    assert len(calls) == 1


def test_carried_columns_and_counts_stay_with_their_rows(spark):
    days = [dt.date(2020, m, 1) for m in (10, 7, 4, 1)]
    rows = [(1, days[0], 4.0, None, "d"), (1, days[1], 3.0, 30.0, None), (1, days[2], 2.0, 20.0, "b")]
    df = spark.createDataFrame([*rows, (1, days[3], None, None, "a")], "a long, q date, x double, y double, note string")
    got = [tuple(r) for r in impute.knn_impute(df, ["a"], "q", ["x", "y"], carry=["note"]).orderBy("q").collect()]
    assert got == [
        (1, days[3], 3.0, 25.0, "a", 2),
        (1, days[2], 2.0, 20.0, "b", 0),
        (1, days[1], 3.0, 30.0, None, 0),
        (1, days[0], 4.0, 25.0, "d", 1),
    ]
