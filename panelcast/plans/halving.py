"""Tune the boosted trees by successive halving.

All candidates are scored after a few boosting rounds. The better half goes on with twice the
rounds, until one is left. Most fits are short, so the search costs about as much as a handful of
full ones, while the last candidates are compared at a length that tells them apart.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import boosting as gb
from panelcast.operators.metrics import regression_metrics
from panelcast.plans.cleaning import LABEL, TREE_FEATURES
from panelcast.plans.ingest import write_table
from panelcast.plans.trees import (
    FIT_SEED,
    GRID_DEPTHS,
    GRID_FOLDS,
    GRID_LEARNING_RATES,
    export_predictions,
    predictions,
    score_grid,
    training_rows,
)
from panelcast.workspace import new_folder

FIRST_ROUNDS = 3
STAGE_SCHEMA = "stage int, learning_rate double, max_depth int, rounds int, mean_r2 double, kept boolean"


class Scored(NamedTuple):
    stage: int
    candidate: gb.TreeParams
    mean_r2: float | None
    kept: bool


def halving_candidates() -> list[gb.TreeParams]:
    """Learning rates, each with all depths. Child weights below 1 allow any child, so they add none."""
    return [gb.TreeParams(learning_rate=rate, max_depth=depth) for rate in GRID_LEARNING_RATES for depth in GRID_DEPTHS]


def better_half(scores: Sequence[float | None]) -> list[int]:
    """The places of the better half, rounded up, in their order; ties go to the earlier one, and no score is last."""
    order = sorted(range(len(scores)), key=lambda i: (scores[i] is None, -(scores[i] or 0.0), i))
    return sorted(order[: (len(scores) + 1) // 2])


def successive_halving(
    spark: SparkSession,
    train: DataFrame,
    candidates: Sequence[gb.TreeParams],
    first_rounds: int = FIRST_ROUNDS,
    folds: int = GRID_FOLDS,
    seed: int = FIT_SEED,
) -> list[Scored]:
    """Every candidate scored in every stage; the only one kept in the last stage has won.

    Scores are mean held-out R2 over contiguous folds of each area, pooled over areas.
    """
    out: list[Scored] = []
    left, stage, rounds = list(candidates), 1, first_rounds
    while left:
        scored = score_grid(spark, train, [c.with_rounds(rounds) for c in left], folds, seed)
        kept = better_half([score for _, score in scored])
        out += [Scored(stage, c, score, i in kept) for i, (c, score) in enumerate(scored)]
        if len(left) <= 2:
            break
        left, stage, rounds = [left[i] for i in kept], stage + 1, 2 * rounds
    return out


def tree_halving_workflow(spark: SparkSession, base_dir: str, candidates: Sequence[gb.TreeParams] | None = None) -> DataFrame:
    """Tune on the training rows, refit the winner on all of them and predict the test rows.

    Returns one row for each stage and candidate. The model, the test predictions (a table, and CSV files
    with area and quarter keys) and their error measures are written beside it.
    """
    folder = new_folder(spark, "tree_halving")
    rows = training_rows(spark, base_dir)
    train = rows.where(~F.col("is_test"))
    if train.isEmpty():
        return spark.createDataFrame([], STAGE_SCHEMA)
    scored = successive_halving(spark, train, candidates or halving_candidates())
    winner = next(s.candidate for s in reversed(scored) if s.kept)
    model = gb.fit(train, LABEL, winner, FIT_SEED)
    model.write().save(f"{folder}/model")
    test = write_table(predictions(model, rows.where("is_test")), f"{folder}/test_predictions")
    export_predictions(test, f"{folder}/test_predictions_csv")
    regression_metrics(test, "actual", "prediction", n_features=len(TREE_FEATURES)).write.parquet(f"{folder}/test_metrics")
    table = [(s.stage, s.candidate.learning_rate, s.candidate.max_depth, s.candidate.rounds, s.mean_r2, s.kept) for s in scored]
    return write_table(spark.createDataFrame(table, STAGE_SCHEMA), f"{folder}/stages")
