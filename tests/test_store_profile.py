"""The stored profile: exact columns equal SQL, approximate ones keep their bounds, months can come in any order."""

from __future__ import annotations

import bisect
from datetime import date, datetime

import pytest

from oracle import duck
from panelcast.plans import store_profile
from panelcast.workspace import new_folder

EXACT = ["n_rows", "n_values", "minimum", "maximum"]
GROUPS_SQL = """
SELECT series_code, field, count(*) AS n_rows, count(v) AS n_values, avg(v) AS mean, min(v) AS minimum,
       max(v) AS maximum, count(DISTINCT area_id) AS n_areas, count(DISTINCT v) AS n_distinct,
       list(v ORDER BY v) FILTER (v IS NOT NULL) AS sorted
FROM (SELECT *, CASE WHEN NOT isnan(value) THEN value END AS v FROM observations)
GROUP BY ALL
"""


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_profile_keeps_its_bounds(spark, request, store):
    base_dir = request.getfixturevalue(store)
    got = {(r["series_code"], r["field"]): r for r in store_profile.store_profile_refresh(spark, base_dir).collect()}
    want = {(r["series_code"], r["field"]): r for r in duck(base_dir, GROUPS_SQL).to_dict("records")}
    assert got.keys() == want.keys() and got
    for key, w in want.items():
        g = got[key]
        assert [g[c] for c in EXACT] == pytest.approx([w[c] for c in EXACT], nan_ok=True)
        assert g["mean"] == pytest.approx(w["mean"], rel=1e-9)
        assert g["n_areas"] == pytest.approx(w["n_areas"], rel=0.05)
        assert g["n_distinct"] == pytest.approx(w["n_distinct"], rel=0.05)
        values = list(w["sorted"])
        for name, share in store_profile.QUANTILES.items():
            assert bisect.bisect_left(values, g[name]) / len(values) <= share + 0.01
            assert bisect.bisect_right(values, g[name]) / len(values) >= share - 0.01
            assert values[bisect.bisect_left(values, g[name])] == g[name]


def deliveries(spark, rows):
    schema = "area_id bigint, series_code string, field string, value double, loaded_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_months_in_any_order_and_again(spark):
    # Made-up deliveries: one series over three months, one that never has a value.
    rows = [
        (i % 7, "sales", "value", 0.1 * i, datetime(2024, 1 + i % 3, 1 + i % 28)) for i in range(300)
    ] + [(1, "empty", "value", None, datetime(2024, 1, 5)), (2, "empty", "value", float("nan"), datetime(2024, 2, 5))]
    observations = deliveries(spark, rows)
    months = [date(2024, m, 1) for m in (1, 2, 3)]
    results = []
    for order in (months, months[::-1], [*months, months[0], months[2]]):
        table = store_profile.summary_table(spark, new_folder(spark, "profile-test"))
        for month in order:
            store_profile.add_months(table, observations, [month])
        results.append({r["series_code"]: r.asDict() for r in store_profile.profile(table).collect()})
    assert results[0] == results[1] == results[2]
    assert results[0]["sales"]["n_rows"] == 300 and results[0]["sales"]["n_distinct"] == 300
    empty = results[0]["empty"]
    assert (empty["n_rows"], empty["n_values"], empty["n_distinct"], empty["n_areas"]) == (2, 0, 0, 2)
    assert [empty[c] for c in ("mean", "minimum", "maximum", *store_profile.QUANTILES)] == [None] * 8


def test_refresh_reads_only_newer_deliveries(spark):
    january = [(1, "sales", "value", 1.0, datetime(2024, 1, 5))]
    february = [(1, "sales", "value", 3.0, datetime(2024, 2, 5))]
    table = store_profile.summary_table(spark, new_folder(spark, "profile-test"))
    store_profile.add_months(table, deliveries(spark, january + february))
    # January's rows are gone from the source, and February has grown: January's summary still counts.
    store_profile.add_months(table, deliveries(spark, [*february, (2, "sales", "value", 8.0, datetime(2024, 2, 9))]))
    (row,) = store_profile.profile(table).collect()
    assert (row["n_rows"], row["mean"], row["n_areas"]) == (3, 4.0, 2)
