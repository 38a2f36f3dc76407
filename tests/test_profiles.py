"""Correlations and sampled imputation on rows whose answers are worked out by hand."""

from __future__ import annotations

import pytest

from panelcast.operators.impute import sampled_donor_impute
from panelcast.operators.profile import correlation_matrix


def test_correlations_use_the_rows_that_both_columns_have(spark):
    rows = [(1.0, 2.0, 7.1), (2.0, None, 7.1), (3.0, 5.0, 7.1), (4.0, 4.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    found = {(r["col_a"], r["col_b"]): (r["r"], r["n_pairs"]) for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(found) == 9
    assert found["a", "b"] == found["b", "a"] == (pytest.approx(0.785714, abs=1e-6), 3)
    assert found["a", "a"] == (pytest.approx(1.0), 4)
    assert found["a", "c"] == (None, 3) and found["c", "c"] == (None, 3)


def test_correlations_of_an_empty_table(spark):
    df = spark.createDataFrame([], "a double, b double")
    assert {tuple(r)[2:] for r in correlation_matrix(df, ["a", "b"]).collect()} == {(None, 0)}


def test_sampled_donors_need_not_be_complete(spark):
    # No row has all three columns.
    rows = [(1, 1.0, 10.0, None), (2, 2.0, None, 5.0), (3, 9.0, None, 8.0), (4, None, None, None)]
    df = spark.createDataFrame(rows, "id int, a double, b double, c double")
    found = {r["id"]: tuple(r)[1:] for r in sampled_donor_impute(df, ["id"], ["a", "b", "c"], k=1).collect()}
    assert found == {1: (1.0, 10.0, 5.0, 1), 2: (2.0, 10.0, 5.0, 1), 3: (9.0, 10.0, 8.0, 1), 4: (4.0, 10.0, 6.5, 3)}
