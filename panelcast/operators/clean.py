"""Cleaning: complete cases, percentile bands, trimming and outlier lists.

Band bounds come from a window per key, so the rows are read once.
Comparisons are wrapped in ``coalesce(..., false)`` so that "inside" and
"outside" always partition the input, nulls included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def complete_cases(df: DataFrame, required: Sequence[str], set_aside: Sequence[str] = ()) -> DataFrame:
    """Drop ``set_aside`` columns first, then rows with a null in any ``required`` column."""
    missing = [c for c in [*required, *set_aside] if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.drop(*set_aside).na.drop("any", subset=list(required))


def with_band(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    lower: float = 0.05,
    upper: float = 0.95,
    approximate: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """``df`` with ``lo`` and ``hi``: the lower and upper percentiles of ``column`` per key.

    A window keeps the rows beside their bounds, so the input is read once and not joined to itself.
    """
    x = F.col(column)
    q = F.percentile_approx(x, [lower, upper], accuracy) if approximate else F.percentile(x, [lower, upper])
    banded = df.withColumn("_q", q.over(Window.partitionBy(*keys)))
    return banded.withColumns({"lo": F.col("_q")[0], "hi": F.col("_q")[1]}).drop("_q")


def in_band(column: str) -> F.Column:
    """True when ``lo <= column <= hi``; false when any of them is null."""
    return F.coalesce(F.col(column).between(F.col("lo"), F.col("hi")), F.lit(False))


def drop_by_key(df: DataFrame, bad: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove the rows named in ``bad`` (an anti-join on the keys)."""
    return df.join(bad.select(*keys), list(keys), "left_anti")
