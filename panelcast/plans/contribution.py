"""How well each indicator predicts growth and its direction, alone and within the full linear model."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import elastic_net as en
from panelcast.operators.sampling import contiguous_folds
from panelcast.plans.linear import ALPHAS, FOLDS, L1_RATIO, LABEL, LINEAR_FEATURES, linear_feature_rows, materialize
from panelcast.plans.panels import panel

INDICATORS = tuple(c for c in LINEAR_FEATURES if c != "quarter" and not c.endswith("_pct"))
SCHEMA = "feature_set string, indicator string, cv_mse double, direction_share double"


class Scored(NamedTuple):
    feature_set: str
    indicator: str
    cv_mse: float
    fits: dict[int, en.LinearFit]  # by the fold that each predicts


def feature_sets() -> list[tuple[str, str, list[str]]]:
    """All features; all but an indicator's; an indicator's alone. Its percent change goes with it."""
    own = lambda c: [f for f in (c, f"{c}_pct") if f in LINEAR_FEATURES]
    return [
        ("all", "all", [*LINEAR_FEATURES]),
        *(("without", c, [f for f in LINEAR_FEATURES if f not in own(c)]) for c in INDICATORS),
        *(("only", c, own(c)) for c in INDICATORS),
    ]


def part_of(m: en.Moments, features: Sequence[str], chosen: Sequence[str]) -> en.Moments:
    """The moments of some of the features, and of the label."""
    at = [*(features.index(f) for f in chosen), len(features)]
    return en.Moments(m.n, m.mean[at], m.comoment[np.ix_(at, at)])


def best_fits(folds: dict[int, en.Moments], features: Sequence[str], chosen: Sequence[str]) -> tuple[float, dict[int, en.LinearFit]]:
    """The smallest cross-validated squared error of a row over all penalties, and the fits that give it.

    No row is read again: every model's moments are parts of the same ones.
    """
    held = {f: part_of(m, features, chosen) for f, m in folds.items() if m.n}
    results = []
    for alpha in ALPHAS:
        fits = {}
        for fold in held:
            train = en.Moments(0.0, np.zeros(len(chosen) + 1), np.zeros((len(chosen) + 1,) * 2))
            for other, m in held.items():
                train = train.merge(m) if other != fold else train
            if train.n:
                fits[fold] = en.fit_from_moments(train, chosen, alpha, L1_RATIO)
        if len(fits) == len(held):
            results.append((sum(fits[f].sse(m) for f, m in held.items()) / sum(m.n for m in held.values()), alpha, fits))
    if not results:
        return float("nan"), {}
    error, _, fits = min(results, key=lambda r: r[:2])
    return error, fits


def direction_shares(folded: DataFrame, scored: Sequence[Scored]) -> dict[tuple[str, str], float]:
    """For each model, the share of rows with growth or decline whose prediction has the same sign: one pass for all."""
    spark = folded.sparkSession
    weights = [
        (s.feature_set, s.indicator, fold, fit.intercept, [fit.as_dict().get(f, 0.0) for f in LINEAR_FEATURES])
        for s in scored
        for fold, fit in s.fits.items()
    ]
    models = spark.createDataFrame(weights, "feature_set string, indicator string, fold int, b0 double, b array<double>")
    rows = folded.where(F.col(LABEL) != 0).select("fold", LABEL, F.array(*[F.col(f).cast("double") for f in LINEAR_FEATURES]).alias("x"))
    # The models are a few short rows whatever the number of areas.
    both = rows.join(F.broadcast(models), "fold")
    predicted = F.aggregate(F.zip_with("b", "x", lambda b, x: b * x), F.col("b0"), lambda total, part: total + part)
    hit = (F.signum(predicted) == F.signum(LABEL)).cast("double")
    found = both.groupBy("feature_set", "indicator").agg(F.avg(hit).alias("share")).collect()
    return {(r["feature_set"], r["indicator"]): r["share"] for r in found}


def contributions(rows: DataFrame) -> DataFrame:
    """One row for each of the `feature_sets`, scored on complete rows of the linear features."""
    spark = rows.sparkSession
    folded = materialize(contiguous_folds(rows, ["area_id"], "quarter_start", FOLDS))
    found = en.collect_moments(folded, LINEAR_FEATURES, LABEL, keys=["fold"])
    folds = {fold: m for (fold,), m in found.items()}
    scored = [Scored(kind, name, *best_fits(folds, LINEAR_FEATURES, chosen)) for kind, name, chosen in feature_sets()]
    shares = direction_shares(folded, scored) if any(s.fits for s in scored) else {}
    table = [
        (s.feature_set, s.indicator, s.cv_mse if s.fits else None, shares.get((s.feature_set, s.indicator))) for s in scored
    ]
    return spark.createDataFrame(table, SCHEMA)


def indicator_contribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated error and share of right directions with all indicators, without each, and with each alone."""
    return contributions(linear_feature_rows(panel(spark, base_dir)))
