"""First releases and the revision impact on new-quarter estimates."""

from __future__ import annotations

import math

from panelcast.plans import linear
from panelcast.sources import claims
from panelcast.sources.store import first_releases

from test_incremental import _obs


def test_first_release_is_earliest_delivery(spark):
    got = {(r["area_id"], r["obs_date"]): r for r in first_releases(_obs(spark)).collect()}
    by_key = {}
    for r in _obs(spark).collect():
        k = (r["area_id"], r["obs_date"])
        order = (r["vintage"], r["loaded_at"], r["obs_id"])
        if k not in by_key or order < by_key[k][0]:
            by_key[k] = (order, r)
    assert set(got) == set(by_key)
    for k, (_, r) in by_key.items():
        assert got[k]["obs_id"] == r["obs_id"]
        v = r["value"]
        assert (got[k]["value"] is None) == (v is None or v != v)


def test_current_estimate_matches_nowcast_scoring(spark, sf001):
    impact = {r["area_code"]: r for r in linear.nowcast_revision_impact(spark, sf001).collect()}
    scored = {r["area_code"]: r["prediction"] for r in linear.nowcast_scoring(spark, sf001).collect()}
    assert impact and set(impact) == set(scored)
    for code, r in impact.items():
        want = scored[code]
        assert (r["current_estimate"] is None) == (want is None)
        if want is not None:
            assert math.isclose(r["current_estimate"], want, rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(r["revision_impact"], r["current_estimate"] - r["first_release_estimate"], abs_tol=1e-12)


def test_both_panels_take_the_same_claims(spark, odd, monkeypatch):
    """Revisions concern observations only, so the claims are worked out once."""
    worked_out, original = [], claims.quarterly_mean

    def quarterly_mean(claim_weeks):
        worked_out.append(claim_weeks)
        return original(claim_weeks)

    monkeypatch.setattr(claims, "quarterly_mean", quarterly_mean)
    assert linear.nowcast_revision_impact(spark, odd).count() > 0
    assert len(worked_out) == 1
