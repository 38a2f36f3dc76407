"""Penalized linear regression (elastic net) from sufficient statistics.

The model minimizes, over a free intercept ``b0`` and unscaled coefficients ``b``::

    (1 / (2n)) * sum (y - b0 - x.b)^2 + a * r * |b|_1 + a * (1 - r) / 2 * |b|_2^2

With the intercept free this depends on the data only through the row count,
the means and the population covariances of ``[x, y]``. Spark computes those in
one pass (``covar_pop`` is merged with a stable pairwise update, map-side
before the shuffle), per group when asked: per fold, per area. The remaining
problem has p unknowns and is solved exactly on the p x p matrix: coordinate
descent on the standardized problem finds the sign pattern, and the active set
is then solved from the optimality conditions, so coefficients are exact to
rounding rather than to an iteration tolerance.

Fold statistics merge without another pass over the data (Chan et al.'s
pairwise update), so k-fold cross-validation over many penalties still reads the
data once. Held-out errors follow from the held-out fold's own statistics.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Row count, means and co-moment matrix (n * population covariance) of ``[x..., y]``."""

    n: float
    mean: np.ndarray
    comoment: np.ndarray

    def merge(self, other: "Moments") -> "Moments":
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        comoment = self.comoment + other.comoment + np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(n, mean, comoment)

    @property
    def cov(self) -> np.ndarray:
        return self.comoment / self.n


def moment_columns(features: Sequence[str], label: str) -> list[Column]:
    """Aggregates whose values ``moments_from_row`` turns into ``Moments``."""
    cols = [*features, label]
    pairs = [F.covar_pop(F.col(a), F.col(b)) for i, a in enumerate(cols) for b in cols[i:]]
    return [
        F.count(F.lit(1)).alias("_n"),
        F.array(*[F.avg(F.col(c)) for c in cols]).alias("_mean"),
        F.array(*pairs).alias("_cov"),
    ]


def complete_rows(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    cols = [*features, label]
    return df.na.drop("any", subset=cols).withColumns(
        {c: F.col(c).cast("double") for c in cols}
    )


def moments_from_row(n, mean, cov, p: int) -> Moments:
    size = p + 1
    if not n:
        return Moments(0.0, np.zeros(size), np.zeros((size, size)))
    m = np.zeros((size, size))
    k = 0
    for i in range(size):
        for j in range(i, size):
            m[i, j] = m[j, i] = cov[k]
            k += 1
    return Moments(float(n), np.array(mean, dtype=float), m * float(n))


def group_moments(df: DataFrame, features: Sequence[str], label: str, keys: Sequence[str] = ()) -> DataFrame:
    """One row per key (or one pooled row) with ``_n``, ``_mean`` and ``_cov``."""
    rows = complete_rows(df, features, label)
    grouped = rows.groupBy(*keys) if keys else rows.groupBy()
    return grouped.agg(*moment_columns(features, label))


def pooled_moments(df: DataFrame, features: Sequence[str], label: str) -> Moments:
    """The moments of all complete rows: each task sums its own as matrices, the driver merges one short row a task."""
    size = len(features) + 1

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Moments(0.0, np.zeros(size), np.zeros((size, size)))
        for batch in batches:
            if batch.num_rows:
                x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                # Taken from the first row, a constant column has a variance of exactly zero.
                apart = x - x[0]
                mean = apart.mean(axis=0)
                apart -= mean
                total = total.merge(Moments(float(len(x)), x[0] + mean, apart.T @ apart))
        values = [[total.n], [total.mean.tolist()], [total.comoment.ravel().tolist()]]
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["n", "mean", "comoment"])

    rows = complete_rows(df, features, label).select(*features, label)
    total = Moments(0.0, np.zeros(size), np.zeros((size, size)))
    for part in rows.mapInArrow(summed, "n double, mean array<double>, comoment array<double>").collect():
        total = total.merge(Moments(part["n"], np.array(part["mean"]), np.reshape(part["comoment"], (size, size))))
    return total


def collect_moments(df: DataFrame, features: Sequence[str], label: str, keys: Sequence[str] = ()) -> dict:
    """Moments per key value, gathered on the driver (one small row per key)."""
    if not keys:
        return {(): pooled_moments(df, features, label)}
    p = len(features)
    out = {}
    for row in group_moments(df, features, label, keys).collect():
        k = tuple(row[c] for c in keys)
        out[k] = moments_from_row(row["_n"], row["_mean"], row["_cov"], p)
    return out


def _soft(z: float, t: float) -> float:
    return np.sign(z) * max(abs(z) - t, 0.0)


def solve_penalized(S: np.ndarray, c: np.ndarray, l1: float, l2: float, max_sweeps: int = 20000) -> np.ndarray:
    """Minimize ``b'Sb/2 - c'b + l1 |b|_1 + l2 |b|^2 / 2`` exactly.

    ``S`` is the feature covariance and ``c`` the feature-label covariance.
    """
    p = len(c)
    if p == 0:
        return np.zeros(0)
    scale = np.sqrt(np.diag(S))
    scale[scale == 0] = 1.0
    Z = S / np.outer(scale, scale)
    cz = c / scale
    l1z = l1 / scale
    l2z = l2 / (scale * scale)
    H = Z + np.diag(l2z)
    beta = np.zeros(p)
    for sweep in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            if H[j, j] <= 0:
                continue
            rho = cz[j] - H[j] @ beta + H[j, j] * beta[j]
            new = _soft(rho, l1z[j]) / H[j, j]
            biggest = max(biggest, abs(new - beta[j]))
            beta[j] = new
        if sweep % 5 == 4 or biggest < 1e-15:
            exact = _active_set_solution(H, cz, l1z, beta)
            if exact is not None:
                return exact / scale
        if biggest < 1e-15:
            break
    return beta / scale


def _active_set_solution(H, c, l1, beta):
    """Solve the optimality conditions on beta's sign pattern; None if they fail."""
    active = np.flatnonzero(beta != 0)
    out = np.zeros(len(c))
    if len(active):
        s = np.sign(beta[active])
        try:
            sol = np.linalg.solve(H[np.ix_(active, active)], c[active] - l1[active] * s)
        except np.linalg.LinAlgError:
            return None
        if np.any(np.sign(sol) != s):
            return None
        out[active] = sol
    grad = c - H @ out
    inactive = np.setdiff1d(np.arange(len(c)), active)
    if np.any(np.abs(grad[inactive]) > l1[inactive] * (1 + 1e-9) + 1e-15):
        return None
    return out


@dataclass
class LinearFit:
    intercept: float
    coefficients: np.ndarray
    features: tuple[str, ...]

    def as_dict(self) -> dict[str, float]:
        return dict(zip(self.features, (float(b) for b in self.coefficients)))

    def sse(self, m: Moments) -> float:
        """Sum of squared errors on the rows summarized by ``m``."""
        if m.n == 0:
            return 0.0
        p = len(self.features)
        cov = m.cov
        b = self.coefficients
        bias = m.mean[p] - self.intercept - m.mean[:p] @ b
        value = bias * bias + cov[p, p] - 2 * b @ cov[:p, p] + b @ cov[:p, :p] @ b
        return float(m.n * max(value, 0.0))


def fit_from_moments(m: Moments, features: Sequence[str], alpha: float, l1_ratio: float = 0.5) -> LinearFit:
    p = len(features)
    cov = m.cov
    b = solve_penalized(cov[:p, :p], cov[:p, p], alpha * l1_ratio, alpha * (1 - l1_ratio))
    b0 = m.mean[p] - m.mean[:p] @ b
    return LinearFit(float(b0), b, tuple(features))


def r2_from(sse: float, m: Moments) -> float:
    """``1 - SSE / SST`` with the constant-label rule (1 if both are 0, 0 if only SST)."""
    p = len(m.mean) - 1
    sst = float(m.comoment[p, p]) if m.n else 0.0
    if sst <= 0:
        return 1.0 if sse == 0 else 0.0
    return 1.0 - sse / sst


def predict_column(fit: LinearFit) -> Column:
    """``b0 + x.b`` as a column expression (NULL when any feature is null)."""
    expr = F.lit(fit.intercept)
    for name, b in fit.as_dict().items():
        expr = expr + F.lit(b) * F.col(name).cast("double")
    return expr
