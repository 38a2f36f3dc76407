"""Each indicator's contribution against fits on the rows themselves."""

from __future__ import annotations

import numpy as np
import pytest

from panelcast.operators import elastic_net as en
from panelcast.plans import contribution
from panelcast.plans.linear import ALPHAS, LABEL, LINEAR_FEATURES


def descend(x: np.ndarray, y: np.ndarray, alpha: float) -> tuple[float, np.ndarray]:
    """Plain coordinate descent on the penalized squared error of the rows."""
    x0, y0, b = x - x.mean(axis=0), y - y.mean(), np.zeros(x.shape[1])
    for _ in range(3000):
        for j in range(len(b)):
            rho = x0[:, j] @ (y0 - x0 @ b + x0[:, j] * b[j]) / len(y)
            b[j] = np.sign(rho) * max(abs(rho) - alpha / 2, 0) / (x0[:, j] @ x0[:, j] / len(y) + alpha / 2)
    return y.mean() - x.mean(axis=0) @ b, b


def test_models_equal_fits_on_the_rows(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(150, len(LINEAR_FEATURES)))
    y = 2 * x[:, 0] - x[:, 4] + 0.3 * rng.normal(size=150)
    y[::50] = 0.0  # neither growth nor decline
    rows = [(i // 50, i % 50, float(t), *map(float, r)) for i, (t, r) in enumerate(zip(y, x, strict=True))]
    schema = f"area_id long, quarter_start long, {LABEL} double, " + ", ".join(f"{c} double" for c in LINEAR_FEATURES)
    found = {(r["feature_set"], r["indicator"]): r for r in contribution.contributions(spark.createDataFrame(rows, schema)).collect()}
    assert len(found) == 17
    fold = np.arange(150) % 50 // 10
    for kind, name, chosen in contribution.feature_sets():
        if (kind, name) not in {("all", "all"), ("without", "avg_hours"), ("only", "new_orders"), ("only", "spread_10y_ff")}:
            continue
        part, best = x[:, [LINEAR_FEATURES.index(c) for c in chosen]], (np.inf, None)
        for alpha in ALPHAS:
            predicted = np.zeros(150)
            for f in range(5):
                b0, b = descend(part[fold != f], y[fold != f], alpha)
                predicted[fold == f] = b0 + part[fold == f] @ b
            error = ((y - predicted) ** 2).mean()
            if error < best[0]:
                best = error, (np.sign(predicted) == np.sign(y))[y != 0].mean()
        assert found[kind, name]["cv_mse"] == pytest.approx(best[0], rel=1e-6)
        assert found[kind, name]["direction_share"] == pytest.approx(best[1])
    assert found["without", "avg_hours"]["cv_mse"] > found["all", "all"]["cv_mse"]


def test_parts_of_moments_are_moments_of_parts():
    x = np.random.default_rng(0).normal(size=(30, 4))
    whole = en.Moments(30.0, x.mean(axis=0), np.cov(x.T, bias=True) * 30)
    part = contribution.part_of(whole, ["a", "b", "c"], ["c", "a"])
    assert np.allclose(part.comoment, np.cov(x[:, [2, 0, 3]].T, bias=True) * 30)
