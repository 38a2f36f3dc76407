"""Squared-error boosted regression trees on MLlib, with staged scoring and importances.

Parameters are stated the way tree-boosting users write them and mapped onto
``GBTRegressor``:

* ``learning_rate`` -> ``stepSize``; ``rounds`` -> ``maxIter``;
  ``max_depth`` -> ``maxDepth`` (0 is a single leaf);
* ``row_sample`` -> ``subsamplingRate``; ``feature_sample`` -> a fractional
  ``featureSubsetStrategy`` (drawn per node rather than per tree);
* ``min_child_weight`` is a bound on the hessian sum of a child. Under squared
  error every row has hessian 1, so it is exactly ``minInstancesPerNode =
  max(1, ceil(min_child_weight))``;
* a penalty on leaf weights (``leaf_l1``) has no MLlib counterpart: asking for
  one raises instead of being silently ignored.

A model with ``r`` rounds is the first ``r`` trees of a longer model fitted with
the same seed, so one fit at the largest round count serves every smaller count
through ``evaluateEachIteration`` (one pass over the scored rows).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FEATURES_COL = "features"


@dataclass(frozen=True)
class TreeParams:
    learning_rate: float = 0.03
    max_depth: int = 1
    min_child_weight: float = 1.0
    rounds: int = 200
    row_sample: float = 0.7
    feature_sample: float = 0.7
    leaf_l1: float = 0.0

    def __post_init__(self):
        if self.leaf_l1:
            raise ValueError("a penalty on leaf weights is not supported by MLlib's boosted trees")
        if self.rounds < 1 or self.max_depth < 0:
            raise ValueError("rounds must be positive and max_depth non-negative")

    @property
    def min_instances(self) -> int:
        return max(1, math.ceil(self.min_child_weight))

    def fit_key(self) -> tuple:
        """Parameters that change the fitted trees (round count excluded)."""
        return (self.learning_rate, self.max_depth, self.min_instances, self.row_sample, self.feature_sample)

    def with_rounds(self, rounds: int) -> TreeParams:
        return replace(self, rounds=rounds)


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column from numeric columns (nulls are an error)."""
    cast = df.withColumns({c: F.col(c).cast("double") for c in features})
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL, handleInvalid="error").transform(cast)


def estimator(params: TreeParams, label: str, seed: int) -> GBTRegressor:
    return GBTRegressor(
        featuresCol=FEATURES_COL,
        labelCol=label,
        lossType="squared",
        stepSize=params.learning_rate,
        maxDepth=params.max_depth,
        minInstancesPerNode=params.min_instances,
        maxIter=params.rounds,
        subsamplingRate=params.row_sample,
        featureSubsetStrategy=repr(float(params.feature_sample)),
        seed=seed,
    )


def fit(rows: DataFrame, label: str, params: TreeParams, seed: int = 0) -> GBTRegressionModel:
    """Fit on assembled rows (see :func:`assemble`)."""
    return estimator(params, label, seed).fit(rows)


def staged_mse(model: GBTRegressionModel, rows: DataFrame) -> list[float]:
    """Mean squared error of the first 1, 2, ..., n trees on ``rows``."""
    return [float(v) for v in model.evaluateEachIteration(rows, "squared")]


def r2_from_mse(mse: float, label_var: float) -> float:
    """1 - mse / var_pop(label); for a constant label 1 when the error is 0, else 0."""
    if label_var == 0:
        return 1.0 if mse == 0 else 0.0
    return 1.0 - mse / label_var


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], object]]) -> list:
    """Run independent Spark jobs from a few driver threads so their stages overlap.

    Each tree level is a small job; running several fits at once keeps the
    executors busy instead of waiting on one fit's sequence of levels.
    """
    if not jobs:
        return []
    workers = max(1, min(len(jobs), 2 * spark.sparkContext.defaultParallelism, 16))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda job: job(), jobs))


def split_importance(spark: SparkSession, model_path: str, features: Sequence[str]) -> DataFrame:
    """Per feature: number of splitting nodes and share of the total squared-error reduction.

    Reads the node table of a saved model. A node's reduction is its impurity
    gain times its row weight; shares are taken over all splits of all trees, as
    MLlib's ensemble ``featureImportances`` does. Features never split on get 0
    and 0.
    """
    nodes = spark.read.parquet(f"{model_path}/data").select("nodeData.*")
    splits = nodes.where(F.col("leftChild") >= 0).select(
        F.col("split.featureIndex").alias("feature_index"),
        (F.col("gain") * F.col("impurityStats")[0]).alias("_gain"),
    )
    per_feature = splits.groupBy("feature_index").agg(
        F.count(F.lit(1)).alias("splits"), F.sum("_gain").alias("_gain")
    )
    names = spark.createDataFrame(list(enumerate(features)), "feature_index int, feature string")
    joined = names.join(per_feature, "feature_index", "left")
    total = F.sum("_gain").over(Window.partitionBy())
    return joined.select(
        "feature_index",
        "feature",
        F.coalesce(F.col("splits"), F.lit(0)).cast("bigint").alias("splits"),
        F.coalesce(F.try_divide(F.col("_gain"), total), F.lit(0.0)).alias("gain_share"),
    )
