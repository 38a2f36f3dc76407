"""Boosted trees on a planted signal, their importances, and the tuning bookkeeping.

Inputs are small tables made up here.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from panelcast.operators import boosting as gb
from panelcast.operators.sampling import contiguous_folds
from panelcast.plans import trees
from panelcast.workspace import new_folder


@pytest.fixture(scope="module")
def planted(spark):
    random.seed(11)
    rows = []
    for i in range(300):
        a, b, c = random.uniform(-1, 1), random.uniform(-1, 1), random.uniform(-1, 1)
        y = (2.0 if a > 0.2 else -1.0) + 0.05 * random.gauss(0, 1)
        rows.append((i, a, b, c, y))
    df = spark.createDataFrame(rows, "id bigint, a double, b double, c double, y double")
    return gb.assemble(df, ["a", "b", "c"]).cache()


def test_leaf_penalty_is_rejected():
    with pytest.raises(ValueError):
        gb.TreeParams(leaf_l1=10.0)


def test_min_child_weight_maps_to_rows():
    assert gb.TreeParams(min_child_weight=1e-5).min_instances == 1
    assert gb.TreeParams(min_child_weight=2.5).min_instances == 3
    assert gb.TreeParams(min_child_weight=1e-5).fit_key() == gb.TreeParams(min_child_weight=1e-2).fit_key()


def test_fit_beats_the_mean_and_finds_the_signal(spark, planted):
    params = gb.TreeParams(learning_rate=0.3, max_depth=1, rounds=20)
    model = gb.fit(planted, "y", params, seed=1)
    scored = model.transform(planted)
    mse = scored.select(F.avg((F.col("y") - F.col("prediction")) ** 2)).first()[0]
    var = scored.select(F.var_pop("y")).first()[0]
    assert mse < 0.2 * var
    staged = gb.staged_mse(model, planted)
    assert len(staged) == 20 and math.isclose(staged[-1], mse, rel_tol=1e-9)
    folder = new_folder(spark, "test_importance")
    model.write().save(f"{folder}/model")
    imp = {r["feature"]: r for r in gb.split_importance(spark, f"{folder}/model", ["a", "b", "c"]).collect()}
    assert sum(r["splits"] for r in imp.values()) == 20
    assert math.isclose(sum(r["gain_share"] for r in imp.values()), 1.0)
    assert imp["a"]["gain_share"] == max(r["gain_share"] for r in imp.values())
    ml = model.featureImportances.toArray()
    assert all(math.isclose(imp[f]["gain_share"], ml[i], abs_tol=1e-12) for i, f in enumerate("abc"))


def test_shorter_models_are_prefixes(spark, planted):
    long = gb.fit(planted, "y", gb.TreeParams(rounds=12, max_depth=2), seed=4)
    short = gb.fit(planted, "y", gb.TreeParams(rounds=5, max_depth=2), seed=4)
    assert math.isclose(gb.staged_mse(long, planted)[4], gb.staged_mse(short, planted)[-1], rel_tol=1e-12)


def test_grid_is_complete_and_ranked(spark):
    cands = trees.grid_candidates()
    assert len(cands) == 360
    scored = [(c, 0.5 if i in (7, 3) else 0.1) for i, c in enumerate(cands)]
    table = trees.ranked_grid(spark, scored).collect()
    assert len(table) == 360 and sorted(r["rank"] for r in table) == list(range(1, 361))
    top = [r for r in table if r["rank"] == 1][0]
    assert (top["learning_rate"], top["max_depth"], top["min_child_weight"], top["rounds"]) == (
        cands[3].learning_rate, cands[3].max_depth, cands[3].min_child_weight, cands[3].rounds
    )


def test_curve_cuts_at_best_round():
    train = [[4.0, 3.0, 2.0, 1.5, 1.4, 1.3, 1.2, 1.1]]
    test = [[4.0, 3.0, 2.0, 2.5, 2.6, 2.7, 2.8, 2.9]]
    rows = trees._curve_rows(train, test, patience=3)
    assert [r[0] for r in rows] == [1, 2, 3]
    assert rows[-1][3] == math.sqrt(2.0)
    assert min(r[3] for r in rows) == rows[-1][3]


def test_cv_curve_laws(spark, sf0001):
    rows = trees.boosting_cv_curve(spark, sf0001).orderBy("round").collect()
    assert rows
    assert [r["round"] for r in rows] == list(range(1, len(rows) + 1))
    assert rows[-1]["test_rmse_mean"] == min(r["test_rmse_mean"] for r in rows)
    assert all(r["train_rmse_std"] >= 0 and r["test_rmse_std"] >= 0 for r in rows)


def test_recorded_model_laws(spark, sf0001):
    imp = trees.feature_importance(spark, sf0001).collect()
    assert sorted(r["feature"] for r in imp) == sorted(trees.TREE_FEATURES)
    total_splits = sum(r["splits"] for r in imp)
    assert 0 < total_splits <= 200
    assert math.isclose(sum(r["gain_share"] for r in imp), 1.0)
    assert all(r["gain_share"] >= 0 and (r["splits"] > 0 or r["gain_share"] == 0) for r in imp)
    fitted = trees.boosted_fit(spark, sf0001)
    stats = fitted.agg(
        F.avg((F.col("actual") - F.col("prediction")) ** 2).alias("mse"), F.var_pop("actual").alias("var")
    ).first()
    assert stats["mse"] < stats["var"]


def test_grid_scores_are_those_of_the_fitted_models(spark, sf0001):
    train = trees.training_rows(spark, sf0001).where("not is_test")
    candidates = [gb.TreeParams(learning_rate=0.1, max_depth=2, rounds=r) for r in (3, 6)]
    folded = contiguous_folds(train, ["area_id"], "quarter_start", 2).cache()
    expected = [[], []]
    for f in (0, 1):
        held = folded.where(F.col("fold") == f)
        spread = held.agg(F.var_pop(trees.LABEL)).first()[0]
        errors = gb.staged_mse(gb.fit(folded.where(F.col("fold") != f), trees.LABEL, candidates[1], 0), held)
        for scores, c in zip(expected, candidates):
            scores.append(gb.r2_from_mse(errors[c.rounds - 1], spread))
    scored = trees.score_grid(spark, train, candidates, 2, 0)
    assert [c for c, _ in scored] == candidates
    assert all(math.isclose(s, sum(e) / 2, rel_tol=1e-6) for (_, s), e in zip(scored, expected))


def test_workflow_beats_the_constant_forecast(spark, sf001):
    candidates = [gb.TreeParams(learning_rate=0.07, max_depth=d, rounds=r) for d in (1, 2) for r in (10, 20)]
    table = trees.grid_search(spark, sf001, candidates).collect()
    assert len(table) == 4 and [r["rank"] for r in table].count(1) == 1
    assert all(r["mean_r2"] is not None for r in table)
    test = trees.prediction_export(spark, sf001, candidates).collect()
    train = trees.training_rows(spark, sf001).where("not is_test").agg(F.avg(trees.LABEL)).first()[0]
    error = sum((r["actual"] - r["prediction"]) ** 2 for r in test)
    assert error < sum((r["actual"] - train) ** 2 for r in test)
