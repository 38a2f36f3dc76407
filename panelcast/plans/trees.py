"""Boosted-tree jobs: fit, grid tuning, round-by-round cross-validation, importances.

All of them start from the trimmed complete cases (see ``plans.cleaning``) with
growth as the label and seven tree features. The rows are materialized once per
job (``checkpoint`` into the session's checkpoint folder) and cached, because
every boosting round reads them again.

Tuning fits each distinct parameter set once per fold at the largest round
count and reads the smaller counts from the staged errors, so the 360-candidate
grid costs 24 fits per fold rather than 360. Each fit is distributed by MLlib, at any
number of rows, and several run concurrently.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators import boosting as gb
from panelcast.operators.metrics import regression_metrics
from panelcast.operators.sampling import contiguous_folds, even_shuffled_folds
from panelcast.plans.cleaning import COMPLETE_COLUMNS, LABEL, TREE_FEATURES, split_trimmed, trimmed_rows
from panelcast.plans.ingest import write_table
from panelcast.plans.panels import panel
from panelcast.sources.delimited import read_delimited, write_delimited
from panelcast.workspace import checkpoint_root, new_folder

# Best parameters recorded for the tree model (rate, depth, rounds, sampling).
RECORDED = gb.TreeParams(learning_rate=0.03, max_depth=1, rounds=200, row_sample=0.7, feature_sample=0.7)
# The tuning grid: learning rates x depths x minimum child weights x rounds.
GRID_LEARNING_RATES = (0.03, 0.05, 0.07)
GRID_DEPTHS = (0, 1, 2, 3, 4, 5, 6, 7)
GRID_MIN_CHILD_WEIGHTS = (1e-5, 1e-3, 1e-2)
GRID_ROUNDS = (100, 200, 300, 400, 500)
GRID_FOLDS = 2
SPLIT_SEED = 0
FIT_SEED = 0
CURVE_FOLDS = 10
CURVE_ROUNDS = 50
CURVE_PATIENCE = 10
CURVE_SEED = 123

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("quarter_start", T.DateType()),
        T.StructField("actual", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)
GRID_SCHEMA = (
    "learning_rate double, max_depth int, min_child_weight double, rounds int, mean_r2 double, rank int"
)


def grid_candidates() -> list[gb.TreeParams]:
    """The grid in its listed order (learning rate outermost, rounds innermost)."""
    return [
        gb.TreeParams(learning_rate=lr, max_depth=d, min_child_weight=w, rounds=r)
        for lr, d, w, r in itertools.product(GRID_LEARNING_RATES, GRID_DEPTHS, GRID_MIN_CHILD_WEIGHTS, GRID_ROUNDS)
    ]


def _cached(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True).cache()


def tree_rows(p: DataFrame) -> DataFrame:
    """Trimmed complete cases with the feature vector."""
    return gb.assemble(trimmed_rows(p).select(*COMPLETE_COLUMNS), TREE_FEATURES)


def predictions(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(
        F.col("area_id").cast("bigint").alias("area_id"),
        "quarter_start",
        F.col(LABEL).alias("actual"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def fit_recorded(spark: SparkSession, base_dir: str) -> tuple[object, DataFrame, str]:
    """The recorded-parameter model on all trimmed rows, saved under a fresh folder."""
    rows = _cached(tree_rows(panel(spark, base_dir)))
    if rows.isEmpty():
        return None, rows, ""
    model = gb.fit(rows, LABEL, RECORDED, FIT_SEED)
    folder = new_folder(spark, "boosted_fit")
    model.write().save(f"{folder}/model")
    return model, rows, folder


def boosted_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees with the recorded best parameters; in-sample actual and prediction per row."""
    model, rows, _ = fit_recorded(spark, base_dir)
    if model is None:
        return _empty(spark, PREDICTION_SCHEMA)
    return predictions(model, rows)


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split counts and share of total gain per tree feature of the recorded-parameter model."""
    model, _, folder = fit_recorded(spark, base_dir)
    if model is None:
        names = [(f, 0, 0.0) for f in TREE_FEATURES]
        return spark.createDataFrame(names, "feature string, splits bigint, gain_share double")
    return gb.split_importance(spark, f"{folder}/model", TREE_FEATURES).select("feature", "splits", "gain_share")


def _label_variance(rows: DataFrame, keys) -> dict:
    stats = rows.groupBy(*keys).agg(F.var_pop(LABEL).alias("v"), F.count(F.lit(1)).alias("n")).collect()
    return {tuple(r[k] for k in keys): (r["v"], r["n"]) for r in stats}


def score_grid(spark: SparkSession, train: DataFrame, candidates: list[gb.TreeParams], folds: int, seed: int):
    """Mean held-out R2 of every candidate over contiguous per-area folds of ``train``.

    Returns ``[(candidate, mean_r2), ...]`` in the candidates' order.
    """
    folded = _cached(contiguous_folds(train, ["area_id"], "quarter_start", folds))
    sizes = _label_variance(folded, ["fold"])
    usable = [f for f in range(folds) if (f,) in sizes and sizes[(f,)][1] < sum(n for _, n in sizes.values())]
    longest = {}
    for c in candidates:
        key = c.fit_key()
        longest[key] = max(longest.get(key, 0), c.rounds)
    by_key = {c.fit_key(): c for c in candidates}
    # Deepest and longest fits first, so the concurrent fits finish close together.
    work = sorted(
        ((key, f) for key in longest for f in usable),
        key=lambda kf: (-by_key[kf[0]].max_depth, -longest[kf[0]]),
    )

    def job(key, f):
        params = by_key[key].with_rounds(longest[key])
        model = gb.fit(folded.where(F.col("fold") != f), LABEL, params, seed)
        return gb.staged_mse(model, folded.where(F.col("fold") == f))

    staged = gb.run_concurrently(spark, [lambda k=k, f=f: job(k, f) for k, f in work])
    errors = dict(zip(work, staged))
    out = []
    for c in candidates:
        scores = [
            gb.r2_from_mse(errors[(c.fit_key(), f)][c.rounds - 1], sizes[(f,)][0])
            for f in usable
        ]
        out.append((c, sum(scores) / len(scores) if scores else None))
    folded.unpersist()
    return out


def ranked_grid(spark: SparkSession, scored) -> DataFrame:
    """One row per candidate with its rank: highest mean R2 first, ties to the earlier candidate."""
    order = sorted(
        range(len(scored)),
        key=lambda i: (scored[i][1] is None, -(scored[i][1] or 0.0), i),
    )
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [
        (c.learning_rate, c.max_depth, c.min_child_weight, c.rounds, s, rank[i])
        for i, (c, s) in enumerate(scored)
    ]
    return spark.createDataFrame(rows, GRID_SCHEMA)


def training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    split = split_trimmed(panel(spark, base_dir), 0.3, SPLIT_SEED)
    return _cached(gb.assemble(split, TREE_FEATURES))


def tune(spark: SparkSession, rows: DataFrame, folder: str, candidates: list[gb.TreeParams] | None = None):
    """Score the candidates (the whole grid if not given) on the training rows, keep the table and refit
    the winner on all of them."""
    train = rows.where(~F.col("is_test"))
    candidates = candidates or grid_candidates()
    scored = score_grid(spark, train, candidates, GRID_FOLDS, FIT_SEED)
    table = ranked_grid(spark, scored)
    table = write_table(table, f"{folder}/candidates")
    best_index = min(
        range(len(scored)), key=lambda i: (scored[i][1] is None, -(scored[i][1] or 0.0), i)
    )
    best = scored[best_index][0]
    model = gb.fit(train, LABEL, best, FIT_SEED)
    model.write().save(f"{folder}/model")
    return table, best, model


def grid_search(spark: SparkSession, base_dir: str, candidates: list[gb.TreeParams] | None = None) -> DataFrame:
    """Every tree parameter combination scored by two-fold cross-validated R2, ranked; winner refit."""
    rows = training_rows(spark, base_dir)
    if rows.where(~F.col("is_test")).isEmpty():
        return _empty(spark, GRID_SCHEMA)
    table, _, _ = tune(spark, rows, new_folder(spark, "grid_search"), candidates)
    return table


def tree_workflow(
    spark: SparkSession, base_dir: str, folder: str, candidates: list[gb.TreeParams] | None = None
) -> DataFrame:
    """Split, tune, refit, predict the test rows; writes every intermediate result under ``folder``."""
    rows = training_rows(spark, base_dir)
    if rows.where(~F.col("is_test")).isEmpty():
        return _empty(spark, PREDICTION_SCHEMA)
    _, best, model = tune(spark, rows, folder, candidates)
    chosen = spark.createDataFrame(
        [(best.learning_rate, best.max_depth, best.min_child_weight, best.rounds)],
        "learning_rate double, max_depth int, min_child_weight double, rounds int",
    )
    chosen.write.parquet(f"{folder}/chosen")
    test = write_table(predictions(model, rows.where(F.col("is_test"))), f"{folder}/test_predictions")
    write_delimited(test, f"{folder}/test_predictions_csv")
    regression_metrics(test, "actual", "prediction", n_features=len(TREE_FEATURES)).write.parquet(
        f"{folder}/test_metrics"
    )
    return test


def boosted_tree_workflow(
    spark: SparkSession, base_dir: str, candidates: list[gb.TreeParams] | None = None
) -> DataFrame:
    """Tree entry point: test actuals and predictions of the tuned, refitted boosted model.

    Also writes the candidates' scores, the chosen parameters, the model, the
    predictions as keyed CSV files and the test metrics.
    """
    return tree_workflow(spark, base_dir, new_folder(spark, "boosted_tree_workflow"), candidates)


def export_predictions(df: DataFrame, path: str) -> DataFrame:
    """Write keyed predictions as header CSV files and read them back; the two must be equal."""
    write_delimited(df, path)
    back = read_delimited(df.sparkSession, path, PREDICTION_SCHEMA)
    source = df.select(*PREDICTION_SCHEMA.fieldNames())
    if not (source.exceptAll(back).isEmpty() and back.exceptAll(source).isEmpty()):
        raise AssertionError(f"exported predictions in {path} differ from the written rows")
    return back


def prediction_export(
    spark: SparkSession, base_dir: str, candidates: list[gb.TreeParams] | None = None
) -> DataFrame:
    """The tree workflow's test predictions written as CSV files with keys, read back unchanged."""
    folder = new_folder(spark, "prediction_export")
    test = tree_workflow(spark, base_dir, folder, candidates)
    return export_predictions(test, f"{folder}/export")


def recorded_prediction_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of the recorded-parameter model as CSV files with keys, read back unchanged."""
    rows = training_rows(spark, base_dir)
    train = rows.where(~F.col("is_test"))
    if train.isEmpty():
        return _empty(spark, PREDICTION_SCHEMA)
    folder = new_folder(spark, "recorded_prediction_export")
    model = gb.fit(train, LABEL, RECORDED, FIT_SEED)
    test = write_table(predictions(model, rows.where(F.col("is_test"))), f"{folder}/test_predictions")
    return export_predictions(test, f"{folder}/export")


def score_schemes(spark: SparkSession, schemes: dict[str, DataFrame], params: gb.TreeParams, seed: int) -> DataFrame:
    """Held-out R2 of each scheme's folds (column ``fold``); all fits of all schemes run side by side."""
    schema = "scheme string, fold int, n_test bigint, r2 double, mean_r2 double"
    kept = {name: _cached(rows) for name, rows in schemes.items()}
    sizes = {name: _label_variance(rows, ["fold"]) for name, rows in kept.items()}

    def job(name: str, fold: int) -> float | None:
        rows = kept[name]
        train, held = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        if len(sizes[name]) < 2:
            return None  # nothing to learn from
        error = (F.col(LABEL) - F.col("prediction")) ** 2
        mse = gb.fit(train, LABEL, params, seed).transform(held).agg(F.avg(error)).first()[0]
        return gb.r2_from_mse(mse, sizes[name][(fold,)][0])

    work = [(name, fold) for name in schemes for (fold,) in sorted(sizes[name])]
    scores = dict(zip(work, gb.run_concurrently(spark, [lambda n=n, f=f: job(n, f) for n, f in work]), strict=True))
    for rows in kept.values():
        rows.unpersist()
    out = []
    for name, fold in work:
        present = [s for (n, _), s in scores.items() if n == name and s is not None]
        mean = sum(present) / len(present) if present else None
        out.append((name, fold, sizes[name][(fold,)][1], scores[(name, fold)], mean))
    return spark.createDataFrame(out, schema)


def boosted_cross_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out R2 of the recorded-parameter trees over three contiguous and ten shuffled folds of the training rows."""
    train = training_rows(spark, base_dir).where(~F.col("is_test")).drop("is_test")
    schemes = {
        "contiguous": contiguous_folds(train, ["area_id"], "quarter_start", 3),
        "shuffled": even_shuffled_folds(train, ["area_id", "quarter_start"], 10, SPLIT_SEED),
    }
    return score_schemes(spark, schemes, RECORDED, FIT_SEED)


def _curve_rows(staged_train, staged_test, patience: int):
    rounds = min(len(s) for s in staged_train + staged_test)
    rows = []
    best_round, best_score = 0, float("inf")
    for r in range(rounds):
        train = [v**0.5 for v in (s[r] for s in staged_train)]
        test = [v**0.5 for v in (s[r] for s in staged_test)]
        tm, sm = sum(train) / len(train), sum(test) / len(test)
        ts = (sum((v - tm) ** 2 for v in train) / len(train)) ** 0.5
        ss = (sum((v - sm) ** 2 for v in test) / len(test)) ** 0.5
        rows.append((r + 1, tm, ts, sm, ss))
        if sm < best_score:
            best_round, best_score = r + 1, sm
        elif r + 1 - best_round >= patience:
            break
    return rows[:best_round]


def boosting_cv_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and spread over ten folds of train and held-out RMSE per round, cut at the best round."""
    schema = "round int, train_rmse_mean double, train_rmse_std double, test_rmse_mean double, test_rmse_std double"
    rows = _cached(contiguous_folds(tree_rows(panel(spark, base_dir)), ["area_id"], "quarter_start", CURVE_FOLDS))
    present = [r["fold"] for r in rows.select("fold").distinct().collect()]
    usable = sorted(present) if len(present) > 1 else []
    params = RECORDED.with_rounds(CURVE_ROUNDS)

    def job(f):
        train, test = rows.where(F.col("fold") != f), rows.where(F.col("fold") == f)
        model = gb.fit(train, LABEL, params, CURVE_SEED)
        return gb.staged_mse(model, train), gb.staged_mse(model, test)

    staged = gb.run_concurrently(spark, [lambda f=f: job(f) for f in usable])
    if not staged:
        return _empty(spark, schema)
    out = _curve_rows([s[0] for s in staged], [s[1] for s in staged], CURVE_PATIENCE)
    return spark.createDataFrame(out, schema)
