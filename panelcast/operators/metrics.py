"""Regression error measures, all from one aggregation.

``e = label - prediction``. R² and explained variance are ratios to the
population variance of the label; for a constant label they are 1 when their
numerator is 0 and 0 otherwise. Pairs with a null label or prediction are
skipped. The pooled median uses the distributed exact quantile, so no task
holds all errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.profile import exact_quantiles


def _ratio_score(numerator: Column, label_var: Column) -> Column:
    return (
        F.when(label_var == 0, F.when(numerator == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.try_divide(numerator, label_var))
    )


def regression_metrics(
    df: DataFrame,
    label: str,
    prediction: str,
    keys: Sequence[str] = (),
    n_features: int = 1,
) -> DataFrame:
    """Per key (or pooled): n, mse, rmse, r2, adjusted_r2, explained_variance,
    max_error and median_abs_error."""
    pairs = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull()).select(
        *keys,
        F.col(label).cast("double").alias("_y"),
        (F.col(label) - F.col(prediction)).cast("double").alias("_e"),
    )
    common = [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("_e") * F.col("_e")).alias("mse"),
        F.var_pop("_y").alias("_var_y"),
        F.var_pop("_e").alias("_var_e"),
        F.max(F.abs("_e")).alias("max_error"),
    ]
    if keys:
        # A key's rows are bounded (one area's quarters), so its median buffer is too.
        agg = pairs.groupBy(*keys).agg(*common, F.median(F.abs("_e")).alias("median_abs_error"))
    else:
        pooled = pairs.select(F.lit("all").alias("column_name"), F.abs("_e").alias("value"))
        median = exact_quantiles(pooled, [0.5]).select("column_name", F.col("quantile").alias("median_abs_error"))
        agg = (
            pairs.agg(*common)
            .withColumn("column_name", F.lit("all"))
            .join(median, "column_name", "left")
            .drop("column_name")
        )
    dof = F.col("n") - F.lit(n_features) - F.lit(1)
    out = agg.withColumns(
        {
            "rmse": F.sqrt("mse"),
            "r2": _ratio_score(F.col("mse"), F.col("_var_y")),
            "explained_variance": _ratio_score(F.col("_var_e"), F.col("_var_y")),
        }
    )
    out = out.withColumn(
        "adjusted_r2",
        F.when(dof > 0, F.lit(1.0) - (F.lit(1.0) - F.col("r2")) * F.try_divide(F.col("n") - 1, dof)),
    )
    return out.select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        "mse",
        "rmse",
        "r2",
        "adjusted_r2",
        "explained_variance",
        "max_error",
        "median_abs_error",
    )
