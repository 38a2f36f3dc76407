"""Distributed exact quantiles against NumPy's linear interpolation, on tables built here."""

from __future__ import annotations

import math
import random

import numpy as np

from panelcast.operators.profile import exact_quantiles

PROBS = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]


def test_exact_quantiles_match_numpy(spark):
    random.seed(5)
    groups = {
        "example": [1.0, 2.0, 3.0, 10.0],
        "single": [4.5],
        "ties": [round(random.uniform(0, 3), 0) for _ in range(500)],
        "spread": [random.gauss(0, 1) for _ in range(3000)],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [("ties", None), ("empty", None)]
    df = spark.createDataFrame(rows, "column_name string, value double").repartition(6)
    got = {(r["column_name"], r["p"]): r["quantile"] for r in exact_quantiles(df, PROBS).collect()}
    assert not any(g == "empty" for g, _ in got)
    for g, vs in groups.items():
        for p in PROBS:
            want = float(np.quantile(np.array(vs), p))
            assert math.isclose(got[(g, p)], want, rel_tol=1e-12, abs_tol=1e-12), (g, p)
    assert math.isclose(got[("example", 0.25)], 1.75)
