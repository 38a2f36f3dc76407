"""Evaluation jobs on small tables with answers worked out by hand, and their laws on a store."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from panelcast.operators import elastic_net as en
from panelcast.plans import evaluation, linear
from panelcast.plans.panels import panel
from panelcast.workspace import new_folder


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_missing_runs(spark):
    dates = {
        "monthly": ["2020-01-01", "2020-04-15", "2020-04-20", "2020-05-01"],
        "quarterly": ["1969-10-01", "1971-01-01"],
        "daily": ["2024-03-01", "2024-03-02", "2024-03-04", "2024-03-07", "2024-03-12"],
        "weekly": ["2020-01-01", "2021-01-01"],
    }
    rows = [(1, s, "value", day(d), 1.0) for s, ds in dates.items() for d in ds]
    rows.append((1, "monthly", "value", day("2020-02-01"), None))
    readings = spark.createDataFrame(rows, "area_id bigint, series_code string, field string, obs_date date, value double")
    catalog = spark.createDataFrame(
        [("monthly", "M"), ("quarterly", "Q"), ("daily", "D"), ("weekly", "W")], "series_code string, frequency string"
    )
    found = {(r[1], str(r[3]), str(r[4]), r[5]) for r in evaluation.missing_runs(readings, catalog).collect()}
    assert found == {
        ("monthly", "2020-02-01", "2020-03-01", 2),
        ("quarterly", "1970-01-01", "1970-10-01", 4),
        ("daily", "2024-03-05", "2024-03-06", 2),
        ("daily", "2024-03-08", "2024-03-11", 2),
    }


def test_realized_growth_uses_the_newest_readings(spark):
    def reading(area, date, value, vintage):
        return (area, day(date), value, day(vintage), dt.datetime(2026, 6, 1))

    output = spark.createDataFrame(
        [
            reading(1, "2025-10-01", 90.0, "2026-01-20"),
            reading(1, "2025-10-01", 100.0, "2026-05-20"),
            reading(1, "2026-01-01", 110.0, "2026-05-20"),
            reading(2, "2025-10-01", 100.0, "2026-01-20"),
            reading(2, "2026-01-01", float("nan"), "2026-05-20"),
        ],
        "area_id bigint, obs_date date, value double, vintage date, loaded_at timestamp",
    )
    areas = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "area_id bigint, area_code string")
    predictions = spark.createDataFrame(
        [("A", "2026-Q1", -0.1), ("B", "2026-Q1", 0.1), ("C", "soon", 0.1)],
        "area_code string, period_label string, prediction double",
    )
    got = {r["area_code"]: r for r in evaluation.realized_growth(predictions, output, areas).collect()}
    assert math.isclose(got["A"]["actual"], 1.1**4 - 1) and got["A"]["direction_hit"] is False
    assert all(got[a]["actual"] is None and got[a]["direction_hit"] is None for a in "BC")


def test_saved_model_scores_as_before(spark):
    fit = en.LinearFit(0.5, np.array([2.0, -1.0]), ("x", "y"))
    folder = new_folder(spark, "saved")
    linear.save_model(spark, fit, folder)
    rows = spark.createDataFrame(
        [("A", "q", None, 3.0, 1.0), ("B", "q", None, None, 1.0), ("C", "q", None, float("nan"), 1.0)],
        "area_code string, period_label string, submitted_at timestamp, y double, x double",
    )
    got = {r["area_code"]: r["prediction"] for r in evaluation.score_submissions(rows, folder).collect()}
    assert got == {"A": -0.5, "B": None, "C": None}


def test_laws_on_a_store(spark, sf0001):
    table = evaluation.extended_model_evaluation(spark, sf0001).collect()
    assert [r["alpha"] for r in table] == list(linear.ALPHAS) and [r["chosen"] for r in table].count(True) == 1
    assert min(table, key=lambda r: (r["cv_mse"], -r["alpha"]))["chosen"]
    pairs = {(r[0], r[1], r[2]): r["r"] for r in evaluation.model_table_correlations(spark, sf0001).collect()}
    assert len(pairs) == 341 and all(pairs[(t, b, a)] == r for (t, a, b), r in pairs.items())
    chart, p = evaluation.imputed_growth_chart(spark, sf0001), panel(spark, sf0001)
    assert chart.count() == p.count()
    assert chart.where("not ism_imputed and ism_neworder is not null").count() == p.where("ism_neworder is not null").count()
    accuracy = evaluation.nowcast_accuracy(spark, sf0001)
    assert accuracy.where("actual is not null").count() > 0
    scored = evaluation.saved_model_scoring(spark, sf0001)
    assert scored.count() == spark.read.parquet(f"{sf0001}/nowcast_inputs.parquet").count()
    assert scored.where(F.col("prediction").isNotNull()).count() > 0
