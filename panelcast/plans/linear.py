"""Linear-model jobs: imputed features, elastic-net fits, penalty choice and nowcasts.

Feature tables are materialized once per job with ``checkpoint()`` into the
session's checkpoint folder, so the panel, the imputation and the percent
changes are computed once however many aggregates follow. Every fit reads the
data through one aggregation of sufficient statistics (see
``panelcast.operators.elastic_net``); fitted models are written as coefficient
tables beside the job's other outputs.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators import elastic_net as en
from panelcast.operators import pooled_impute
from panelcast.operators.impute import knn_impute, sampled_donor_impute
from panelcast.operators.metrics import regression_metrics
from panelcast.operators.sampling import contiguous_folds, train_test_split
from panelcast.operators.series import filled_forward, ordered_window
from panelcast.operators.topk import skip_first_per_key
from panelcast.plans.cleaning import trimmed_rows
from panelcast.plans.ingest import write_table
from panelcast.plans.panel import claims_by_area, extend_panel, file_indicators, in_panel, panel_with_claims
from panelcast.plans.panels import QUARTERLY_PANEL_SQL, extended_panel, panel
from panelcast.sources.nowcast_inputs import NOWCAST_FEATURES, latest_submissions
from panelcast.sources.store import first_releases
from panelcast.sources.tables import Store
from panelcast.workspace import checkpoint_root, new_folder

LABEL = "gdp_growth"
IMPUTED = (
    "avg_hours",
    "weekly_claims",
    "ism_neworder",
    "new_orders",
    "building_permits",
    "equity_composite",
    "spread_10y_ff",
    "consumer_confidence",
)
PCT_OF_IMPUTED = ("weekly_claims", "ism_neworder", "new_orders", "building_permits", "consumer_confidence")
LINEAR_FEATURES = (
    "avg_hours",
    "weekly_claims",
    "quarter",
    "ism_neworder",
    "new_orders",
    "building_permits",
    "spread_10y_ff",
    "consumer_confidence",
    "equity_change",
    *[f"{c}_pct" for c in PCT_OF_IMPUTED],
)
EXTENDED_IMPUTED = (
    *IMPUTED,
    "unemployment_rate",
    "core_price_change",
    "mortgage_service_ratio",
    "housing_months_supply",
)
EXTENDED_FEATURES = NOWCAST_FEATURES
ALPHAS = (0.0001, 0.001, 0.01, 0.1, 0.3, 0.5, 0.7, 1.0)
ALPHA = 0.01
L1_RATIO = 0.5
FOLDS = 5


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage: a reliable checkpoint in the session's checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def imputed_panel(p: DataFrame, past_only: bool = False) -> DataFrame:
    """The eight base indicators imputed per area; growth, quarter and equity change carried."""
    carry = [LABEL, "quarter", "equity_change"]
    return knn_impute(p, ["area_id"], "quarter_start", IMPUTED, k=2, carry=carry, past_only=past_only)


def knn_impute_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing panel indicators filled from the two nearest quarters of the same area."""
    out = imputed_panel(panel(spark, base_dir))
    return out.select("area_id", "quarter_start", *IMPUTED, "n_imputed")


def approx_knn_impute(spark: SparkSession, base_dir: str, max_donors: int = 1024) -> DataFrame:
    """Missing panel indicators filled across areas from a bounded, hash-sampled donor set."""
    p = panel(spark, base_dir)
    return sampled_donor_impute(p, ["area_id", "quarter_start"], IMPUTED, k=2, max_donors=max_donors)


def pooled_knn_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing panel indicators filled from the two most similar quarters of any area, searched exactly."""
    return pooled_impute.pooled_knn_impute(panel(spark, base_dir), ["area_id", "quarter_start"], IMPUTED)


def linear_feature_table(p: DataFrame, past_only: bool = False) -> DataFrame:
    """Imputed indicators, their percent changes and the label; first quarter skipped."""
    imp = imputed_panel(p, past_only)
    w = ordered_window(["area_id"], "quarter_start")
    filled = {f"_f_{c}": filled_forward(c, w) for c in PCT_OF_IMPUTED}
    imp = imp.withColumns(filled)
    imp = imp.withColumns(
        {
            f"{c}_pct": F.try_divide(F.col(f"_f_{c}"), F.lag(f"_f_{c}", 1).over(w)) - F.lit(1.0)
            for c in PCT_OF_IMPUTED
        }
    ).drop(*filled)
    imp = skip_first_per_key(imp, ["area_id"], "quarter_start")
    imp = imp.withColumn("quarter", F.col("quarter").cast("double"))
    return imp.select("area_id", "quarter_start", LABEL, *LINEAR_FEATURES)


def linear_feature_rows(p: DataFrame) -> DataFrame:
    """The complete rows of :func:`linear_feature_table`."""
    return linear_feature_table(p).na.drop("any", subset=[LABEL, *LINEAR_FEATURES])


def linear_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The linear model's feature table."""
    out = linear_feature_rows(panel(spark, base_dir))
    return out.select(
        "area_id",
        "quarter_start",
        LABEL,
        "avg_hours",
        "weekly_claims",
        "quarter",
        "ism_neworder",
        "new_orders",
        "building_permits",
        "spread_10y_ff",
        "consumer_confidence",
        "equity_change",
        *[f"{c}_pct" for c in PCT_OF_IMPUTED],
    )


def coefficient_rows(spark: SparkSession, fit: en.LinearFit) -> DataFrame:
    rows = [(name, float(b)) for name, b in fit.as_dict().items()] + [("intercept", fit.intercept)]
    schema = T.StructType(
        [T.StructField("feature", T.StringType(), False), T.StructField("coefficient", T.DoubleType(), True)]
    )
    return spark.createDataFrame(rows, schema)


def save_model(spark: SparkSession, fit: en.LinearFit, folder: str) -> None:
    coefficient_rows(spark, fit).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/model")


def load_model(spark: SparkSession, folder: str) -> en.LinearFit:
    """The model that :func:`save_model` wrote below ``folder``."""
    saved = {r["feature"]: r["coefficient"] for r in spark.read.parquet(f"{folder}/model").collect()}
    intercept = saved.pop("intercept")
    return en.LinearFit(intercept, np.array([*saved.values()]), tuple(saved))


def pooled_fit(rows: DataFrame, features, alpha: float = ALPHA) -> tuple[en.LinearFit, en.Moments]:
    m = en.collect_moments(rows, features, LABEL)[()]
    return en.fit_from_moments(m, features, alpha, L1_RATIO), m


def elastic_net_fit(spark: SparkSession, base_dir: str, alpha: float = ALPHA) -> DataFrame:
    """One penalized linear model on all areas' linear features: coefficients and intercept."""
    fit, _ = pooled_fit(linear_feature_rows(panel(spark, base_dir)), LINEAR_FEATURES, alpha)
    return coefficient_rows(spark, fit)


def alpha_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-sample R2, MSE, RMSE and non-zero coefficients for each penalty strength."""
    m = en.collect_moments(linear_feature_rows(panel(spark, base_dir)), LINEAR_FEATURES, LABEL)[()]
    return _sweep_rows(spark, m)


def _sweep_rows(spark: SparkSession, m: en.Moments) -> DataFrame:
    rows = []
    for a in ALPHAS:
        fit = en.fit_from_moments(m, LINEAR_FEATURES, a, L1_RATIO)
        sse = fit.sse(m)
        mse = sse / m.n if m.n else None
        rows.append(
            (
                float(a),
                en.r2_from(sse, m),
                mse,
                None if mse is None else mse**0.5,
                int((fit.coefficients != 0).sum()),
            )
        )
    return spark.createDataFrame(rows, "alpha double, r2 double, mse double, rmse double, n_nonzero int")


def fold_moments(rows: DataFrame, features, k: int = FOLDS) -> dict[int, en.Moments]:
    folded = contiguous_folds(rows, ["area_id"], "quarter_start", k)
    found = en.collect_moments(folded, features, LABEL, keys=["fold"])
    p = len(features)
    empty = en.moments_from_row(0, None, None, p)
    return {f: found.get((f,), empty) for f in range(k)}


def _cv_choice(spark: SparkSession, folds: dict[int, en.Moments], features):
    everything = _merge(folds.values())
    results = []
    for a in ALPHAS:
        errors = []
        for f, held in folds.items():
            if held.n == 0:
                continue
            train = _merge(m for g, m in folds.items() if g != f)
            fit = en.fit_from_moments(train, features, a, L1_RATIO)
            errors.append(fit.sse(held) / held.n)
        results.append((float(a), sum(errors) / len(errors) if errors else None))
    scored = [r for r in results if r[1] is not None]
    best = min(scored, key=lambda r: (r[1], -r[0]))[0] if scored else None
    refit = en.fit_from_moments(everything, features, best, L1_RATIO) if best is not None else None
    rows = [(a, mse, a == best, refit.intercept if refit else None) for a, mse in results]
    df = spark.createDataFrame(rows, "alpha double, cv_mse double, chosen boolean, refit_intercept double")
    return df, refit


def _merge(moments) -> en.Moments:
    out = None
    for m in moments:
        out = m if out is None else out.merge(m)
    return out


def elastic_net_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Penalty chosen by five-fold cross-validated error, refit on all rows and kept."""
    rows = materialize(linear_feature_rows(panel(spark, base_dir)))
    table, refit = _cv_choice(spark, fold_moments(rows, LINEAR_FEATURES), LINEAR_FEATURES)
    if refit is not None:
        save_model(spark, refit, new_folder(spark, "elastic_net_cv"))
    return table


def cross_val_score(spark: SparkSession, base_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Per-fold and mean held-out R2 of the penalized linear model."""
    rows = materialize(linear_feature_rows(panel(spark, base_dir)))
    folds = fold_moments(rows, LINEAR_FEATURES)
    scores = []
    for f, held in folds.items():
        train = _merge(m for g, m in folds.items() if g != f)
        fit = en.fit_from_moments(train, LINEAR_FEATURES, alpha, L1_RATIO)
        scores.append((f, int(held.n), en.r2_from(fit.sse(held), held) if held.n else None))
    present = [s for _, _, s in scores if s is not None]
    mean_r2 = sum(present) / len(present) if present else None
    return spark.createDataFrame(
        [(f, n, r2, mean_r2) for f, n, r2 in scores], "fold int, n_test bigint, r2 double, mean_r2 double"
    )


def per_area_elastic_net(
    spark: SparkSession, base_dir: str, alpha: float = ALPHA, min_rows: int = 20
) -> DataFrame:
    """One penalized linear model per area with at least ``min_rows`` rows.

    Each area's sufficient statistics are one row; the small solves run inside
    the tasks, batch by batch, so the driver never sees per-area data.
    """
    rows = linear_feature_rows(panel(spark, base_dir))
    stats = en.group_moments(rows, LINEAR_FEATURES, LABEL, keys=["area_id"]).where(F.col("_n") >= min_rows)
    features = list(LINEAR_FEATURES)
    p = len(features)

    def solve_batches(batches):
        for pdf in batches:
            out = []
            for area, n, mean, cov in zip(pdf["area_id"], pdf["_n"], pdf["_mean"], pdf["_cov"]):
                fit = en.fit_from_moments(en.moments_from_row(n, mean, cov, p), features, alpha, L1_RATIO)
                for name, b in fit.as_dict().items():
                    out.append((area, name, b, n))
                out.append((area, "intercept", fit.intercept, n))
            yield pd.DataFrame(out, columns=["area_id", "feature", "coefficient", "n_rows"])

    return stats.mapInPandas(solve_batches, "area_id bigint, feature string, coefficient double, n_rows bigint")


def elastic_net_one_feature(spark: SparkSession, base_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Per area, the closed-form penalized fit of growth on the survey index."""
    rows = trimmed_rows(panel(spark, base_dir))
    x, y = F.col("ism_neworder"), F.col(LABEL)
    stats = rows.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("c"),
        F.var_pop(x).alias("v"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    )
    l1, l2 = alpha * L1_RATIO, alpha * (1 - L1_RATIO)
    slope = F.signum("c") * F.greatest(F.abs("c") - F.lit(l1), F.lit(0.0)) / (F.col("v") + F.lit(l2))
    return stats.select(
        "area_id",
        F.col("n").cast("bigint").alias("n"),
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
    )


def split_linear_rows(p: DataFrame) -> DataFrame:
    rows = linear_feature_rows(p)
    return train_test_split(rows, ["area_id"], "quarter_start", 0.3, 0)


def imputed_elastic_net_workflow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impute, add changes, split, sweep penalties, choose by cross-validation, fit and score.

    Writes the sweep, the penalty choice, the test metrics and the fitted
    model; returns the test rows with actual and predicted growth.
    """
    out = new_folder(spark, "imputed_elastic_net")
    rows = materialize(split_linear_rows(panel(spark, base_dir)))
    train = rows.where(~F.col("is_test"))
    m = en.collect_moments(train, LINEAR_FEATURES, LABEL)[()]
    _sweep_rows(spark, m).write.parquet(f"{out}/alpha_sweep")
    choice, _ = _cv_choice(spark, fold_moments(train, LINEAR_FEATURES), LINEAR_FEATURES)
    choice.write.parquet(f"{out}/penalty_choice")
    fit = en.fit_from_moments(m, LINEAR_FEATURES, ALPHA, L1_RATIO)
    save_model(spark, fit, out)
    test = rows.where(F.col("is_test")).select(
        "area_id", "quarter_start", F.col(LABEL).alias("actual"), en.predict_column(fit).alias("prediction")
    )
    regression_metrics(test, "actual", "prediction", n_features=len(LINEAR_FEATURES)).write.parquet(
        f"{out}/test_metrics"
    )
    return write_table(test, f"{out}/test_predictions")


def actual_vs_predicted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, actual and prediction for each held-out quarter.

    Positions follow (area_id, quarter_start). They come from per-area counts
    turned into running offsets (one row per area) plus the row's rank inside
    its area, so the test rows themselves are never sorted in one partition.
    """
    test = imputed_elastic_net_workflow(spark, base_dir)
    counts = test.groupBy("area_id").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("area_id").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("area_id", "_offset")
    ranked = test.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("area_id").orderBy("quarter_start")) - 1
    )
    joined = ranked.join(offsets, "area_id")
    return joined.select(
        (F.col("_offset") + F.col("_rank")).cast("int").alias("position"),
        "area_id",
        "quarter_start",
        "actual",
        "prediction",
    )


def direction_hit_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area, how often the linear model's held-out prediction has the sign of actual growth.

    Error measures say how far estimates are; this says whether they call the
    direction (growth or contraction) right. A zero on either side counts as its
    own sign.
    """
    test = imputed_elastic_net_workflow(spark, base_dir)
    hit = (F.signum("actual") == F.signum("prediction")).cast("int")
    return test.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(hit).cast("bigint").alias("hits"),
        F.avg(hit.cast("double")).alias("hit_rate"),
    )


def rolling_origin_backtest(
    spark: SparkSession, base_dir: str, alpha: float = ALPHA, min_history: int = 8
) -> DataFrame:
    """Expanding-window evaluation in quarter order, one row per quarter with growth.

    Each quarter is scored by the pooled penalized linear model fitted on the quarters
    before it. Scores are null where fewer than ``min_history`` quarters come before.
    """
    return backtest(panel(spark, base_dir), alpha, min_history)


def backtest(p: DataFrame, alpha: float = ALPHA, min_history: int = 8) -> DataFrame:
    """Score every quarter of panel ``p`` with what was known before it.

    Nothing later than a quarter has a part in its score: gaps are filled from earlier
    quarters alone, and a model uses the features that have values in at least half of
    the quarters before. Only sums per quarter reach the driver, one aggregation for each
    set of features that comes into use.
    """
    rows = materialize(linear_feature_table(p, past_only=True).where(F.col(LABEL).isNotNull()))
    present = rows.groupBy("quarter_start").agg(*[(F.count(c) > 0).alias(c) for c in LINEAR_FEATURES])
    known = sorted(present.collect(), key=lambda r: r["quarter_start"])

    @cache
    def moments(features):
        return en.collect_moments(rows, features, LABEL, keys=["quarter_start"])

    out = []
    for i, row in enumerate(known):
        features = tuple(f for f in LINEAR_FEATURES if i and 2 * sum(r[f] for r in known[:i]) >= i)
        by_quarter = moments(features) if features and i >= min_history else {}
        history = _merge(m for r in known[:i] if (m := by_quarter.get((r["quarter_start"],))))
        held = by_quarter.get((row["quarter_start"],))
        counts = (row["quarter_start"], i, int(history.n) if history else 0, int(held.n) if held else 0)
        if history and held:
            fit = en.fit_from_moments(history, features, alpha, L1_RATIO)
            sse = fit.sse(held)
            mse = sse / held.n
            out.append((*counts, len(features), mse, mse**0.5, en.r2_from(sse, held)))
        else:
            out.append((*counts, len(features), None, None, None))
    return rows.sparkSession.createDataFrame(
        out,
        "quarter_start date, train_quarters int, n_train bigint, n_test bigint, n_features int, "
        "mse double, rmse double, r2 double",
    )


def nowcast_revision_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area, how much data revisions move the new-quarter estimate.

    The extended penalized linear model is fitted twice: on the panel built from
    each reading's first release, and on the panel of current readings. Both
    score each area's latest submitted features; ``revision_impact`` is the
    current estimate minus the first-release one.
    """
    store = Store(spark, base_dir)
    # Both panels take the same claims and file indicators.
    files = materialize(file_indicators(store.indicator_files, store.series_catalog, store.areas))
    claims = materialize(claims_by_area(store.claim_weeks, store.areas))
    fits = {}
    observed = store.observations.where(in_panel())
    for name, obs in (("first", first_releases(observed)), ("current", observed)):
        ext = extend_panel(panel_with_claims(obs, claims), files)
        fits[name], _ = pooled_fit(ext.withColumn("quarter", F.col("quarter").cast("double")), EXTENDED_FEATURES)
    latest, _ = latest_submissions(store.nowcast_inputs, store.areas)
    first, current = en.predict_column(fits["first"]), en.predict_column(fits["current"])
    return latest.select(
        "area_code",
        "period_label",
        first.alias("first_release_estimate"),
        current.alias("current_estimate"),
        (current - first).alias("revision_impact"),
    )


def score_latest_inputs(spark: SparkSession, base_dir: str, fit: en.LinearFit) -> DataFrame:
    store = Store(spark, base_dir)
    latest, _ = latest_submissions(store.nowcast_inputs, store.areas)
    return latest.select("area_code", "period_label", en.predict_column(fit).alias("prediction"))


def nowcast_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth estimates for the new quarter from the extended penalized linear model."""
    out = new_folder(spark, "nowcast_scoring")
    ext = extended_panel(spark, base_dir).withColumn("quarter", F.col("quarter").cast("double"))
    fit, _ = pooled_fit(ext, EXTENDED_FEATURES)
    save_model(spark, fit, out)
    return write_table(score_latest_inputs(spark, base_dir, fit), f"{out}/nowcasts")


def imputed_extended_panel(ext: DataFrame) -> DataFrame:
    carry = [LABEL, "quarter", "equity_change"]
    return knn_impute(ext, ["area_id"], "quarter_start", EXTENDED_IMPUTED, k=2, carry=carry)


def extended_model_rows(imputed: DataFrame) -> DataFrame:
    """The complete rows the 13-feature model is fitted on; each area's first quarter is skipped."""
    rows = skip_first_per_key(imputed, ["area_id"], "quarter_start")
    rows = rows.withColumn("quarter", F.col("quarter").cast("double"))
    columns = [LABEL, *EXTENDED_FEATURES]
    return rows.select("area_id", "quarter_start", *columns).na.drop("any", subset=columns)


def extended_nowcast_workflow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extended panel, per-area imputation of 12 indicators, 13-feature fit, new-quarter estimates."""
    out = new_folder(spark, "extended_nowcast")
    imputed = write_table(imputed_extended_panel(extended_panel(spark, base_dir)), f"{out}/imputed_panel")
    fit, _ = pooled_fit(extended_model_rows(imputed), EXTENDED_FEATURES)
    save_model(spark, fit, out)
    return write_table(score_latest_inputs(spark, base_dir, fit), f"{out}/nowcasts")


ELASTIC_NET_ONE_FEATURE_SQL = f"""WITH panel AS ({QUARTERLY_PANEL_SQL}),
cases AS (
  SELECT * FROM panel
  WHERE gdp_growth IS NOT NULL AND weekly_claims IS NOT NULL AND quarter IS NOT NULL
    AND ism_neworder IS NOT NULL AND building_permits IS NOT NULL AND spread_10y_ff IS NOT NULL
    AND consumer_confidence IS NOT NULL AND equity_change IS NOT NULL),
bounds AS (
  SELECT area_id, quantile_cont(gdp_growth, 0.05) AS lo, quantile_cont(gdp_growth, 0.95) AS hi
  FROM cases GROUP BY area_id),
kept AS (SELECT c.* FROM cases c JOIN bounds b USING (area_id) WHERE c.gdp_growth BETWEEN b.lo AND b.hi),
s AS (
  SELECT area_id, count(*) AS n, covar_pop(ism_neworder, gdp_growth) AS c, var_pop(ism_neworder) AS v,
         avg(ism_neworder) AS mx, avg(gdp_growth) AS my
  FROM kept GROUP BY area_id)
SELECT area_id, n,
       sign(c) * greatest(abs(c) - 0.005, 0) / (v + 0.005) AS slope,
       my - (sign(c) * greatest(abs(c) - 0.005, 0) / (v + 0.005)) * mx AS intercept
FROM s
"""
