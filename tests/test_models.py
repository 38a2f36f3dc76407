"""Linear fits, imputation, splits and metrics against independent plain-Python answers.

All inputs are small tables built here, including nulls, ties and constant columns.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import elastic_net as en
from panelcast.operators.impute import knn_impute
from panelcast.operators.metrics import regression_metrics
from panelcast.operators.sampling import contiguous_folds, train_test_split


def _proximal_solution(X, y, alpha, l1_ratio, steps=200_000):
    """RSS / 2n + a r |b|_1 + a (1 - r) / 2 |b|^2 with a free intercept, by proximal gradient."""
    n, p = X.shape
    xm, ym = X.mean(axis=0), y.mean()
    Xc, yc = X - xm, y - ym
    H = Xc.T @ Xc / n
    g = Xc.T @ yc / n
    step = 1.0 / (np.linalg.eigvalsh(H).max() + alpha * (1 - l1_ratio))
    b = np.zeros(p)
    for _ in range(steps):
        z = b - step * (H @ b - g + alpha * (1 - l1_ratio) * b)
        b_new = np.sign(z) * np.maximum(np.abs(z) - step * alpha * l1_ratio, 0.0)
        if np.max(np.abs(b_new - b)) < 1e-15:
            b = b_new
            break
        b = b_new
    return b, ym - xm @ b


@pytest.mark.parametrize("alpha", [0.0001, 0.01, 0.3, 1.0])
def test_elastic_net_matches_direct_solution(spark, alpha):
    rng = np.random.default_rng(7)
    n, p = 120, 4
    X = rng.normal(size=(n, p)) * np.array([1.0, 3.0, 0.5, 2.0])
    y = 0.8 * X[:, 0] - 0.3 * X[:, 1] + 0.05 * X[:, 3] + rng.normal(scale=0.5, size=n)
    names = [f"x{i}" for i in range(p)]
    rows = [tuple(float(v) for v in X[i]) + (float(y[i]),) for i in range(n)]
    df = spark.createDataFrame(rows, [*names, "y"]).repartition(5)
    m = en.collect_moments(df, names, "y")[()]
    fit = en.fit_from_moments(m, names, alpha, 0.5)
    b, b0 = _proximal_solution(X, y, alpha, 0.5)
    assert np.allclose(fit.coefficients, b, atol=1e-7)
    assert math.isclose(fit.intercept, b0, abs_tol=1e-7)


def test_moments_do_not_depend_on_partitioning(spark):
    rows = [(float(i % 7), float((i * 3) % 11), float(i % 5) - 2.0) for i in range(200)]
    df = spark.createDataFrame(rows, ["a", "b", "y"])
    one = en.collect_moments(df.coalesce(1), ["a", "b"], "y")[()]
    many = en.collect_moments(df.repartition(9), ["a", "b"], "y")[()]
    assert one.n == many.n == 200
    assert np.allclose(one.cov, many.cov) and np.allclose(one.mean, many.mean)


def test_pooled_moments_equal_numpy_and_keep_constants_constant(spark):
    """Made-up rows: one column never changes, one row is incomplete."""
    r = random.Random(4)
    rows = [(r.gauss(1e6, 1), 0.1, r.gauss(0, 1)) for _ in range(90)]
    df = spark.createDataFrame([*rows, (None, 0.1, 5.0)], "a double, b double, y double").repartition(7)
    m, want = en.pooled_moments(df, ["a", "b"], "y"), np.array(rows)
    assert m.n == 90 and m.comoment[1].tolist() == [0.0, 0.0, 0.0]
    np.testing.assert_allclose(m.mean, want.mean(axis=0))
    np.testing.assert_allclose(m.cov, np.cov(want.T, bias=True), atol=1e-9)
    assert en.pooled_moments(df.where("false"), ["a", "b"], "y").n == 0


def _brute_knn(rows, k):
    """Per missing cell: mean of the k nearest rows having that column (nan-euclidean)."""
    p = len(rows[0])
    out = [list(r) for r in rows]
    for c in range(p):
        present = [r[c] for r in rows if r[c] is not None]
        col_mean = sum(present) / len(present) if present else None
        for i, r in enumerate(rows):
            if r[c] is not None:
                continue
            cands = []
            for j, s in enumerate(rows):
                if j == i or s[c] is None:
                    continue
                shared = [t for t in range(p) if r[t] is not None and s[t] is not None]
                if not shared:
                    continue
                d = math.sqrt(p / len(shared) * sum((r[t] - s[t]) ** 2 for t in shared))
                cands.append((d, j, s[c]))
            cands.sort()
            out[i][c] = sum(v for _, _, v in cands[:k]) / len(cands[:k]) if cands else col_mean
    return out


def test_knn_impute_matches_brute_force(spark):
    random.seed(3)
    data = []
    for area in (1, 2):
        for q in range(12):
            row = [round(random.uniform(0, 10), 0) if random.random() > 0.3 else None for _ in range(3)]
            data.append((area, q, *row))
    data.append((3, 0, None, None, None))  # an area with nothing observed
    df = spark.createDataFrame(data, "area bigint, q int, a double, b double, c double")
    got = {(r["area"], r["q"]): (r["a"], r["b"], r["c"]) for r in knn_impute(df, ["area"], "q", ["a", "b", "c"]).collect()}
    for area in (1, 2, 3):
        rows = [tuple(r[2:]) for r in data if r[0] == area]
        want = _brute_knn(rows, 2)
        for q, w in enumerate(want):
            g = got[(area, q)]
            for x, y in zip(g, w):
                assert (x is None and y is None) or math.isclose(x, y, abs_tol=1e-12)


def test_split_sizes_are_exact_and_repeatable(spark):
    rows = [(a, q, float(q)) for a in range(1, 6) for q in range(a * 7)]
    df = spark.createDataFrame(rows, "area bigint, q int, v double")
    first = train_test_split(df, ["area"], "q", 0.3, 0)
    again = train_test_split(df.repartition(7), ["area"], "q", 0.3, 0)
    sizes = {r["area"]: r["t"] for r in first.groupBy("area").agg(F.sum(F.col("is_test").cast("int")).alias("t")).collect()}
    assert sizes == {a: math.ceil(0.3 * a * 7 - 1e-9) for a in range(1, 6)}
    key = lambda d: sorted((r["area"], r["q"], r["is_test"]) for r in d.collect())
    assert key(first) == key(again)
    other = train_test_split(df, ["area"], "q", 0.3, 1)
    assert key(other) != key(first)


def test_contiguous_folds_are_blocks(spark):
    df = spark.createDataFrame([(1, q) for q in range(11)], "area bigint, q int")
    folds = [r["fold"] for r in contiguous_folds(df, ["area"], "q", 5).orderBy("q").collect()]
    assert folds == [0, 0, 0, 1, 1, 2, 2, 3, 3, 4, 4]


def test_metrics_match_numpy(spark):
    y = np.array([1.0, 2.0, 4.0, 3.5, -1.0, 0.0])
    p = np.array([1.5, 2.0, 3.0, 3.0, 0.0, 0.5])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)] + [(None, 1.0)], "y double, p double")
    m = regression_metrics(df, "y", "p", n_features=2).collect()[0]
    e = y - p
    assert m["n"] == 6
    assert math.isclose(m["mse"], np.mean(e * e))
    assert math.isclose(m["r2"], 1 - np.mean(e * e) / np.var(y))
    assert math.isclose(m["explained_variance"], 1 - np.var(e) / np.var(y))
    assert math.isclose(m["adjusted_r2"], 1 - (1 - m["r2"]) * 5 / 3)
    assert math.isclose(m["max_error"], np.max(np.abs(e)))
    assert math.isclose(m["median_abs_error"], np.median(np.abs(e)))


def test_constant_label_scores(spark):
    df = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "y double, p double")
    m = regression_metrics(df, "y", "p").collect()[0]
    assert m["r2"] == 1.0 and m["explained_variance"] == 1.0
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 2.0)], "y double, p double")
    assert regression_metrics(df, "y", "p").collect()[0]["r2"] == 0.0
