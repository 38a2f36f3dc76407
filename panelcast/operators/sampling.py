"""Repeatable splits and folds.

A row's draw is a hash of the text ``seed:key...``: the first 32 bits of its
MD5 as a number. It depends on nothing but the seed and the row's key, so the
split is the same on any cluster, partitioning or row order, and another seed
gives another split. Exact per-entity sizes come from ranking the draws within
the entity (ties broken by the order column).
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.workspace import checkpoint_root


def split_hash(seed: int, keys: Sequence[str]) -> Column:
    """Unsigned 32-bit draw from ``md5('seed:k1:k2...')``."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def ceil_share(n: Column, share: float) -> Column:
    """``ceil(share * n)`` in exact integer arithmetic (0.3 * 10 is 3, not 4)."""
    frac = Fraction(share).limit_denominator(1_000_000)
    numerator = n.cast("bigint") * F.lit(frac.numerator) + F.lit(frac.denominator - 1)
    return F.floor(numerator / F.lit(frac.denominator)).cast("bigint")


def train_test_split(
    df: DataFrame,
    entity: Sequence[str],
    order: str,
    test_share: float = 0.3,
    seed: int = 0,
    flag: str = "is_test",
) -> DataFrame:
    """Add ``flag``: exactly ``ceil(test_share * n)`` test rows in each entity of n rows."""
    draw = split_hash(seed, [*entity, order])
    w_rank = Window.partitionBy(*entity).orderBy(F.col("_draw"), F.col(order))
    w_all = Window.partitionBy(*entity)
    out = df.withColumn("_draw", draw)
    out = out.withColumns(
        {"_rank": F.row_number().over(w_rank), "_n": F.count(F.lit(1)).over(w_all)}
    )
    out = out.withColumn(flag, F.col("_rank") <= ceil_share(F.col("_n"), test_share))
    return out.drop("_draw", "_rank", "_n")


def contiguous_folds(df: DataFrame, entity: Sequence[str], order: str, k: int, fold: str = "fold") -> DataFrame:
    """Add ``fold``: k contiguous blocks per entity in time order, numbered 0..k-1.

    Each fold has ``floor(n / k)`` rows and the first ``n mod k`` folds one more.
    """
    w = Window.partitionBy(*entity).orderBy(order)
    return df.withColumn(fold, (F.ntile(k).over(w) - 1).cast("int"))


def shuffled_folds(df: DataFrame, keys: Sequence[str], k: int, seed: int, fold: str = "fold") -> DataFrame:
    """Add ``fold``: a seeded pseudo-random fold per row, independent of partitioning."""
    return df.withColumn(fold, F.pmod(split_hash(seed, keys), F.lit(k)).cast("int"))


def global_rank(df: DataFrame, order: Sequence[str | Column], rank: str = "rank") -> DataFrame:
    """Add ``rank``: each row's place from 0 in the order of ``order`` over the whole table.

    Rows are dealt to sorted ranges, and a row's rank is its place there plus the sizes of the ranges before.
    The ranges are as many as Spark's partitions, so their sizes fit one small window at any size of the table.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # the bits above are the partition
    ranged = ranged.withColumns({"_range": F.spark_partition_id(), "_place": place}).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    firsts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    ranked = ranged.join(F.broadcast(firsts), "_range")
    return ranked.withColumn(rank, F.col("_first") + F.col("_place")).select(*df.columns, rank)


def even_shuffled_folds(df: DataFrame, keys: Sequence[str], k: int, seed: int, fold: str = "fold") -> DataFrame:
    """Add ``fold``: seeded pseudo-random folds over all rows, whose sizes differ by at most one, larger ones first.

    Rows with unique ``keys`` get the same fold in any partitioning.
    """
    drawn = global_rank(df.withColumn("_draw", split_hash(seed, keys)), ["_draw", *keys], "_rank")
    return drawn.withColumn(fold, F.pmod("_rank", F.lit(k)).cast("int")).drop("_draw", "_rank")
