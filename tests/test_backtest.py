"""The expanding-window backtest uses nothing that comes after the quarter it scores."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from panelcast.operators import elastic_net as en
from panelcast.plans import linear
from panelcast.plans.panels import panel


def test_later_quarters_change_no_score(spark, sf0001):
    p = linear.materialize(panel(spark, sf0001))
    whole = {r["quarter_start"]: r for r in linear.backtest(p).collect()}
    assert len(whole) > 100 and sum(r["mse"] is not None for r in whole.values()) > 100
    cut = sorted(whole)[60]
    early = {r["quarter_start"]: r for r in linear.backtest(p.where(F.col("quarter_start") <= F.lit(cut))).collect()}
    assert sorted(early) == [q for q in sorted(whole) if q <= cut]
    for q, r in early.items():
        assert r[:5] == whole[q][:5]
        assert r["mse"] == whole[q]["mse"] or math.isclose(r["mse"], whole[q]["mse"], rel_tol=1e-9)


def test_a_score_equals_a_direct_fit_on_earlier_quarters(spark, sf0001):
    p = linear.materialize(panel(spark, sf0001))
    last = linear.backtest(p).where("mse is not null").orderBy(F.desc("quarter_start")).first()
    rows = linear.linear_feature_table(p, past_only=True).where(F.col(linear.LABEL).isNotNull())
    features = [f for f in linear.LINEAR_FEATURES if f != "spread_10y_ff"]
    assert last["n_features"] == len(features)
    fit, m = linear.pooled_fit(rows.where(F.col("quarter_start") < F.lit(last["quarter_start"])), features)
    held = rows.where(F.col("quarter_start") == F.lit(last["quarter_start"])).na.drop("any", subset=features)
    mse = held.agg(F.avg((F.col(linear.LABEL) - en.predict_column(fit)) ** 2)).first()[0]
    assert m.n == last["n_train"] and math.isclose(mse, last["mse"], rel_tol=1e-7)
