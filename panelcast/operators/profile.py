"""Column profiles: missing values, moments, exact and approximate quantiles,
modes, distinct counts, correlations and histograms.

Pooled statistics are computed as one wide aggregation (partial aggregates are
combined map-side, so the shuffle carries one small row per partition) and the
single result row is then reshaped into one row per column with ``explode``;
nothing is collected to the driver. Per-key statistics group by the keys.

Exact quantiles interpolate linearly between order statistics at position
``p * (n - 1)``. Per key (one area's quarters) Spark's ``percentile`` is used:
its buffer holds a group's distinct values, which a key bounds. Pooled columns
have no such bound, so :func:`exact_quantiles` finds the order statistics with
a distributed count, range partitioning and per-partition ranks instead; the
approximate variants (``percentile_approx``) remain for speed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.workspace import checkpoint_root


def _rows_from_structs(df: DataFrame, structs: list[Column], keys: Sequence[str] = ()) -> DataFrame:
    """One output row per struct of each input row (a lazy reshape)."""
    return df.select(*keys, F.explode(F.array(*structs)).alias("_r")).select(*keys, "_r.*")


def _computed_once(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The columns as doubles, checkpointed, for statistics that need several passes."""
    checkpoint_root(df.sparkSession)
    return df.select(*[F.col(c).cast("double").alias(c) for c in columns]).checkpoint()


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, null_count, n_rows)`` for each column."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_null_{i}").alias("null_count"),
            F.col("_n").alias("n_rows"),
        )
        for i, c in enumerate(columns)
    ]
    return _rows_from_structs(agg, structs)


def non_null_counts(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """``(group, column_name, present, n_rows)``; rows with a null group form no group."""
    grouped = df.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count(F.col(c)).alias(f"_present_{i}") for i, c in enumerate(columns)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_present_{i}").alias("present"),
            F.col("_n").alias("n_rows"),
        )
        for i, c in enumerate(columns)
    ]
    return _rows_from_structs(grouped, structs, keys=[group])


def schema_profile(df: DataFrame) -> DataFrame:
    """Name, 0-based position, SQL type name and non-null count of every column, with the row count."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count(F.col(f.name)).alias(f"_nn_{i}") for i, f in enumerate(fields)],
    )
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i).cast("int").alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn_{i}").alias("non_null"),
            F.col("_n").alias("n_rows"),
        )
        for i, f in enumerate(fields)
    ]
    return _rows_from_structs(agg, structs)


def count_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-null values per column (0.0 and -0.0 count as one)."""
    agg = df.agg(*[F.count_distinct(F.col(c)).alias(f"_d_{i}") for i, c in enumerate(columns)])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_d_{i}").cast("bigint").alias("n_distinct"))
        for i, c in enumerate(columns)
    ]
    return _rows_from_structs(agg, structs)


def exact_quantiles(
    long: DataFrame, probabilities: Sequence[float], group: str = "column_name", value: str = "value"
) -> DataFrame:
    """``(group, p, quantile)``: each group's values interpolated at ``p * (n - 1)``, exactly.

    No group's values are gathered in one place. Distinct values are counted
    (combined map-side), range-partitioned by (group, value) and checkpointed,
    so the sampled range bounds are fixed once. The count per partition and
    group gives each partition's rank offset (one small row per partition and
    group reaches the driver); a running sum inside each partition gives every
    distinct value its rank interval; and a join with the small table of needed
    ranks (groups x probabilities x 2) picks the order statistics. Groups
    without values have no rows.
    """
    spark = long.sparkSession
    checkpoint_root(spark)
    counts = long.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(parts, group, value).withColumn("_pid", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    totals = ranged.groupBy("_pid", group).agg(F.sum("_c").alias("_n")).collect()
    offsets, sizes = [], {}
    for r in sorted(totals, key=lambda r: (r[group], r["_pid"])):
        offsets.append((int(r["_pid"]), r[group], sizes.get(r[group], 0)))
        sizes[r[group]] = sizes.get(r[group], 0) + int(r["_n"])
    if not sizes:
        return spark.createDataFrame([], f"{group} string, p double, quantile double")
    offset_df = spark.createDataFrame(offsets, f"_pid int, {group} string, _offset long")
    needed = []
    for g, n in sizes.items():
        for p in probabilities:
            h = (n - 1) * float(p)
            lo, hi = int(h // 1), int(-(-h // 1))
            needed += [(g, float(p), h, lo, hi, "lo", lo), (g, float(p), h, lo, hi, "hi", hi)]
    needed_df = spark.createDataFrame(
        needed, f"{group} string, p double, _h double, _lo long, _hi long, _which string, _rank long"
    ).withColumnRenamed(group, "_g")
    w = Window.partitionBy("_pid", group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.join(F.broadcast(offset_df), ["_pid", group]).withColumn(
        "_end", F.col("_offset") + F.sum("_c").over(w) - 1
    ).withColumn("_start", F.col("_end") - F.col("_c") + 1)
    hits = ranked.join(
        F.broadcast(needed_df),
        (F.col(group) == F.col("_g")) & (F.col("_start") <= F.col("_rank")) & (F.col("_rank") <= F.col("_end")),
    )
    picked = hits.groupBy(group, "p", "_h", "_lo", "_hi").agg(
        F.max(F.when(F.col("_which") == "lo", F.col(value))).alias("_vlo"),
        F.max(F.when(F.col("_which") == "hi", F.col(value))).alias("_vhi"),
    )
    interpolated = F.when(
        (F.col("_lo") == F.col("_hi")) | (F.col("_vlo") == F.col("_vhi")), F.col("_vlo")
    ).otherwise(
        (F.col("_hi") - F.col("_h")) * F.col("_vlo") + (F.col("_h") - F.col("_lo")) * F.col("_vhi")
    )
    return picked.select(group, "p", interpolated.alias("quantile"))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    Moments come from one wide aggregation; quartiles from :func:`exact_quantiles`.
    """
    df = _computed_once(df, columns)
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"_n_{i}"),
            F.avg(x).alias(f"_mean_{i}"),
            F.stddev_samp(x).alias(f"_std_{i}"),
            F.min(x).alias(f"_min_{i}"),
            F.max(x).alias(f"_max_{i}"),
        ]
    agg = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n_{i}").alias("count"),
            F.col(f"_mean_{i}").alias("mean"),
            F.when(F.col(f"_n_{i}") >= 2, F.col(f"_std_{i}")).alias("std"),
            F.col(f"_min_{i}").alias("min"),
            F.col(f"_max_{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    moments = _rows_from_structs(agg, structs)
    q = exact_quantiles(long_values(df, columns), [0.25, 0.5, 0.75])
    quartiles = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name) for p, name in
          ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))]
    )
    out = moments.join(quartiles, "column_name", "left")
    return out.select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def long_values(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., column_name, value)`` with the columns' values as doubles."""
    casted = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])
    return casted.unpivot(list(keys), list(columns), "column_name", "value")


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean, exact median and every most frequent value of each column.

    Modes come from a distributed value count: the counts per (column, value)
    are aggregated, the top count per column is found, and the values reaching
    it are gathered in ascending order.
    """
    df = _computed_once(df, columns)
    long = long_values(df, columns).where(F.col("value").isNotNull())
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_mean_{i}") for i, c in enumerate(columns)])
    means = _rows_from_structs(
        means,
        [F.struct(F.lit(c).alias("column_name"), F.col(f"_mean_{i}").alias("mean")) for i, c in enumerate(columns)],
    )
    medians = exact_quantiles(long, [0.5]).select("column_name", F.col("quantile").alias("median"))
    moments = means.join(medians, "column_name", "left")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    top = counts.groupBy("column_name").agg(F.max("_c").alias("_c"))
    modes = (
        counts.join(top, ["column_name", "_c"])
        .withColumnRenamed("_c", "mode_count")
        .groupBy("column_name", "mode_count")
        .agg(F.sort_array(F.collect_list("value")).alias("modes"))
    )
    out = moments.join(modes, "column_name", "left")
    empty = F.array().cast(T.ArrayType(T.DoubleType()))
    return out.select(
        "column_name",
        "mean",
        "median",
        F.coalesce(F.col("modes"), empty).alias("modes"),
        F.coalesce(F.col("mode_count"), F.lit(0)).cast("bigint").alias("mode_count"),
    )


def pearson(x: str, y: str) -> tuple[Column, Column]:
    """Pearson r over rows where both are present, and that row count.

    ``regr_*`` skip rows with a null in either column; a constant column or
    fewer than two rows gives a zero sum of squares and therefore NULL.
    """
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    r = F.when((sxx > 0) & (syy > 0), r)
    return r, F.regr_count(F.col(y), F.col(x))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(col_a, col_b, r, n_pairs)`` for every ordered pair, the diagonal included.

    Each task adds up its rows' products as matrices and returns one short row a pair. Values
    are taken from their column's mean, so that large levels lose no digits. NaN is missing.
    """
    size = len(columns)
    values = _computed_once(df, columns)
    means = values.agg(*[F.avg(F.nanvl(F.col(c), F.lit(None))) for c in values.columns]).first()
    origin = np.array([m or 0.0 for m in means])
    upper = np.triu_indices(size)
    names = ["low", "high", "n", "x", "y", "xx", "yy", "xy", "x_min", "x_max", "y_min", "y_max"]

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, size, size))
        least, most = np.full((size, size), np.inf), np.full((size, size), -np.inf)
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - origin
            held = ~np.isnan(x)
            for j in range(size):  # the range of each column where column j is present
                rows, there = x[held[:, j]], held[held[:, j]]
                least[:, j] = np.minimum(least[:, j], rows.min(axis=0, where=there, initial=np.inf))
                most[:, j] = np.maximum(most[:, j], rows.max(axis=0, where=there, initial=-np.inf))
            x, held = np.where(held, x, 0.0), held.astype(float)
            sums += [held.T @ held, x.T @ held, (x * x).T @ held, x.T @ x]
        n, x, xx, xy = sums
        found = [n, x, x.T, xx, xx.T, xy, least, most, least.T, most.T]
        yield pa.RecordBatch.from_arrays([*map(pa.array, upper), *(pa.array(f[upper]) for f in found)], names)

    total = values.mapInArrow(products, "low long, high long, " + ", ".join(f"{c} double" for c in names[2:]))
    total = total.groupBy("low", "high").agg(
        *[F.sum(c).alias(c) for c in names[2:8]],
        *[(F.min if c.endswith("min") else F.max)(c).alias(c) for c in names[8:]],
    )
    spread = lambda squares, a, b: F.col(squares) - F.col(a) * F.col(b) / F.col("n")
    r = F.try_divide(spread("xy", "x", "y"), F.sqrt(spread("xx", "x", "x") * spread("yy", "y", "y")))
    varies = (F.col("x_min") < F.col("x_max")) & (F.col("y_min") < F.col("y_max"))
    pairs = [(a, b, min(i, j), max(i, j)) for i, a in enumerate(columns) for j, b in enumerate(columns)]
    pairs = df.sparkSession.createDataFrame(pairs, "col_a string, col_b string, low long, high long")
    return pairs.join(total, ["low", "high"], "left").select(
        "col_a",
        "col_b",
        F.when((F.col("n") >= 2) & varies, r).alias("r"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_pairs"),
    )


def correlations_with(df: DataFrame, target: str, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Per key, ``(indicator, r, n_pairs)`` of each column with ``target``."""
    aggs = []
    for i, c in enumerate(columns):
        r, n = pearson(c, target)
        aggs += [r.alias(f"_r_{i}"), n.alias(f"_n_{i}")]
    cast = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in {*columns, target}])
    grouped = cast.groupBy(*keys).agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("indicator"),
            F.col(f"_r_{i}").alias("r"),
            F.col(f"_n_{i}").cast("bigint").alias("n_pairs"),
        )
        for i, c in enumerate(columns)
    ]
    return _rows_from_structs(grouped, structs, keys=keys)


def lead_correlations(
    df: DataFrame,
    target: str,
    columns: Sequence[str],
    keys: Sequence[str],
    position: str,
    leads: Sequence[int],
) -> DataFrame:
    """Per key, ``(indicator, lead_quarters, r, n_pairs)``: each column against
    ``target`` read ``lead`` steps later.

    ``position`` is an integer step number (a calendar quarter index, say), so a
    missing step leaves its pairs out instead of sliding later rows onto it. Every
    lead is a one-row range frame of the same window, which Spark evaluates in one
    sort of each key's rows; the aggregate that follows reuses that partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(position)
    shifted = df.select(
        *keys,
        *[F.col(c).cast("double").alias(c) for c in columns],
        *[
            F.first(F.col(target).cast("double")).over(w.rangeBetween(k, k)).alias(f"_t_{k}")
            for k in leads
        ],
    )
    aggs = []
    structs = []
    for k in leads:
        for i, c in enumerate(columns):
            r, n = pearson(c, f"_t_{k}")
            aggs += [r.alias(f"_r_{k}_{i}"), n.alias(f"_n_{k}_{i}")]
            structs.append(
                F.struct(
                    F.lit(c).alias("indicator"),
                    F.lit(k).alias("lead_quarters"),
                    F.col(f"_r_{k}_{i}").alias("r"),
                    F.col(f"_n_{k}_{i}").cast("bigint").alias("n_pairs"),
                )
            )
    return _rows_from_structs(shifted.groupBy(*keys).agg(*aggs), structs, keys=keys)


def quantiles_by_key(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    probabilities: Sequence[float],
    names: Sequence[str],
    approximate: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Per key: ``n`` non-null values and the quantiles named by ``names``.

    Exact quantiles interpolate linearly at ``p * (n - 1)``; approximate ones
    return data values from a bounded-memory sketch.
    """
    x = F.col(column).cast("double")
    present = df.where(x.isNotNull())
    if approximate:
        q = F.percentile_approx(x, list(probabilities), accuracy)
    else:
        q = F.percentile(x, list(probabilities))
    grouped = present.groupBy(*keys).agg(F.count(x).alias("n"), q.alias("_q"))
    return grouped.select(
        *keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]
    )


def histogram(df: DataFrame, column: str, bins: int = 100) -> DataFrame:
    """Equal-width bin counts over the non-null values, empty bins included.

    The bounds come from a scalar subquery, which Spark evaluates once and
    hands to every task. With equal bounds the range is widened by 0.5 each
    way. The last bin also holds the maximum. No rows when there is no value.
    """
    x = F.col(column).cast("double")
    values = df.select(x.alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    bounds = bounds.select(
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    )
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    binned = values.select(
        F.least(F.floor((F.col("v") - lo) / width) + 1, F.lit(bins)).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    edges = bounds.where(F.col("lo").isNotNull()).select(
        "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    edges = edges.select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        (F.col("lo") + F.col("bin") * w).alias("upper"),
    )
    out = edges.join(counts, "bin", "left")
    return out.select("bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def direction_shares(df: DataFrame, sign: str, keys: Sequence[str]) -> DataFrame:
    """Per key: all rows, and the shares of rows with sign 1 and with sign -1."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.try_divide(F.count_if(F.col(sign) == 1), F.count(F.lit(1))).cast("double").alias("share_up"),
        F.try_divide(F.count_if(F.col(sign) == -1), F.count(F.lit(1))).cast("double").alias("share_down"),
    )
