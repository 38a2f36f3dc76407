"""Successive halving, even folds and cross-validated trees on small tables made up here."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from panelcast.operators import boosting as gb
from panelcast.operators.sampling import even_shuffled_folds
from panelcast.plans import halving, trees
from panelcast.plans.cleaning import LABEL


def test_halving_finds_a_planted_best_setting(spark):
    """Growth adds up from three features, so a single leaf or a low rate cannot reach it in eight rounds."""
    rng = random.Random(1)
    rows = []
    for i in range(400):
        a, b, c = (rng.uniform(-1, 1) for _ in range(3))
        rows.append((i % 4, i, a, b, c, 3.0 * (a > 0.2) + 3.0 * (b > -0.3) + 3.0 * (c > 0)))
    train = gb.assemble(spark.createDataFrame(rows, f"area_id long, quarter_start long, a double, b double, c double, {LABEL} double"), ["a", "b", "c"])
    candidates = [gb.TreeParams(learning_rate=rate, max_depth=depth, row_sample=1.0, feature_sample=1.0) for rate in (0.01, 0.3) for depth in (0, 2)]
    scored = halving.successive_halving(spark, train, [*candidates, candidates[0]], first_rounds=2)
    stages = Counter(s.stage for s in scored)
    assert stages == {1: 5, 2: 3, 3: 2}
    for stage in (1, 2):
        kept = [s.candidate.fit_key() for s in scored if s.stage == stage and s.kept]
        assert kept == [s.candidate.fit_key() for s in scored if s.stage == stage + 1]
    assert [s.candidate.fit_key() for s in scored if s.stage == 3 and s.kept] == [candidates[3].fit_key()]
    assert {s.candidate.rounds for s in scored if s.stage == 3} == {8}


def test_better_half_rounds_up_and_keeps_the_earlier_of_equals():
    assert halving.better_half([0.1, 0.5, 0.5, None, 0.5]) == [1, 2, 4]
    assert halving.better_half([0.5, 0.5]) == [0]
    assert halving.better_half([None]) == [0]
    assert len(halving.halving_candidates()) == 24


def test_shuffled_folds_are_even_and_repeatable(spark):
    keys = spark.range(1003).withColumn("value", F.col("id") % 7)
    folds = {r["id"]: r["fold"] for r in even_shuffled_folds(keys, ["id"], 10, seed=3).collect()}
    sizes = Counter(folds.values())
    assert [sizes[f] for f in range(10)] == [101, 101, 101, *[100] * 7]
    assert folds == {r["id"]: r["fold"] for r in even_shuffled_folds(keys.repartition(7, "value"), ["id"], 10, seed=3).collect()}
    assert folds != {r["id"]: r["fold"] for r in even_shuffled_folds(keys, ["id"], 10, seed=4).collect()}
    assert even_shuffled_folds(keys.limit(0), ["id"], 10, seed=3).count() == 0


def test_schemes_are_scored_on_held_out_rows(spark):
    rng = random.Random(2)
    rows = [(i, x := rng.uniform(-1, 1), 2.0 if x > 0 else -1.0, i % 3) for i in range(240)]
    table = gb.assemble(spark.createDataFrame(rows, f"id long, x double, {LABEL} double, fold int"), ["x"])
    params = gb.TreeParams(learning_rate=0.5, max_depth=1, rounds=5, feature_sample=1.0)
    found = trees.score_schemes(spark, {"thirds": table, "one": table.withColumn("fold", F.lit(4))}, params, 0).collect()
    thirds = [r for r in found if r["scheme"] == "thirds"]
    assert [(r["fold"], r["n_test"]) for r in thirds] == [(0, 80), (1, 80), (2, 80)]
    assert all(r["r2"] > 0.9 and abs(r["mean_r2"] - sum(t["r2"] for t in thirds) / 3) < 1e-12 for r in thirds)
    assert [(r["fold"], r["n_test"], r["r2"]) for r in found if r["scheme"] == "one"] == [(4, 240, None)]
