"""First, last and smallest rows per key.

Per-key limits use ``row_number() <= n`` over a window partitioned by the keys;
Spark plans this as a ``WindowGroupLimit`` on both sides of the shuffle, so each
partition forwards at most ``n`` rows per key. Without keys the limit is a
global ``orderBy(...).limit(n)`` (a ``TakeOrderedAndProject``), never a collect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int = 5, rank_col: str = "rank"
) -> DataFrame:
    """The ``n`` first rows of each key in ``order``, numbered from 1."""
    if not keys:
        return df.orderBy(*order).limit(n)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def last_per_key(df: DataFrame, keys: Sequence[str], order: str, n: int = 1) -> DataFrame:
    """The ``n`` last rows of each key; ``n = 1`` gives the latest period."""
    return first_per_key(df, keys, [F.col(order).desc()], n, rank_col="_pos").drop("_pos")


def smallest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    tie_break: Sequence[str],
    n: int = 5,
    rank_col: str = "rank",
) -> DataFrame:
    """The ``n`` smallest non-null values of ``value`` per key; ties by ``tie_break``."""
    present = df.where(F.col(value).isNotNull())
    return first_per_key(present, keys, [F.col(value).asc(), *tie_break], n, rank_col)


def skip_first_per_key(df: DataFrame, keys: Sequence[str], order: str, n: int = 1) -> DataFrame:
    """Drop the ``n`` first rows of each key (the warm-up rows of a difference)."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") > n).drop("_pos")
