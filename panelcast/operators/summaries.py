"""Mergeable summaries of a numeric column: exact totals and sketches that can be combined.

A summary holds counts, sum and range, a HyperLogLog sketch of the distinct entities and of the
distinct values, and a KLL sketch of the quantiles. Sketches are combined map-side, so a group with
most of the rows costs one small partial result per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions import nan_to_null

#: 2^14 registers: a standard error of 0.8 per cent.
HLL_BITS = 14
#: Items that a quantile sketch keeps on its top level: ranks are off by 0.2 per cent or so.
KLL_SIZE = 1600


def summarize(rows: DataFrame, keys: Sequence[str], entity: str, value: str) -> DataFrame:
    """One summary per group of ``keys``; NaN counts as null. A group without values has null sketches of them."""
    number = nan_to_null(value) + F.lit(0.0)  # turns a negative zero into zero
    rows = rows.select(*keys, F.xxhash64(entity).alias("_entity"), number.alias("_value"))
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("_value").alias("n_values"),
        F.sum("_value").alias("total"),
        F.min("_value").alias("minimum"),
        F.max("_value").alias("maximum"),
        F.hll_sketch_agg("_entity", HLL_BITS).alias("entities"),
        F.hll_sketch_agg(F.when(F.col("_value").isNotNull(), F.xxhash64("_value")), HLL_BITS).alias("values"),
        F.kll_sketch_agg_double("_value", KLL_SIZE).alias("ranks"),
    )


def combine(summaries: DataFrame, keys: Sequence[str], order: str, quantiles: dict[str, float]) -> DataFrame:
    """Answer from summaries alone: one row per group of ``keys``.

    Totals are added in the order of ``order``, so the mean does not depend on how the summaries arrived.
    """
    parts = F.array_sort(F.collect_list(F.struct(order, "total")))
    total = F.aggregate(parts, F.lit(0.0), lambda s, p: s + F.coalesce(p["total"], F.lit(0.0)))
    merged = summaries.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_values").alias("n_values"),
        total.alias("_total"),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
        F.hll_sketch_estimate(F.hll_union_agg("entities")).alias("n_entities"),
        F.hll_sketch_estimate(F.hll_union_agg("values")).alias("n_distinct"),
        F.kll_merge_agg_double("ranks", KLL_SIZE).alias("_ranks"),
    )
    has_values = F.col("n_values") > 0

    def quantile(share: float) -> Column:
        return F.when(has_values, F.kll_sketch_get_quantile_double("_ranks", F.lit(share)))

    return merged.select(
        *keys,
        "n_rows",
        "n_values",
        F.when(has_values, F.col("_total") / F.col("n_values")).alias("mean"),
        "minimum",
        "maximum",
        "n_entities",
        F.when(has_values, F.col("n_distinct")).otherwise(F.lit(0)).cast("bigint").alias("n_distinct"),
        *[quantile(share).alias(name) for name, share in quantiles.items()],
    )
