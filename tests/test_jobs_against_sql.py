"""Each job equals its plain-SQL statement, run by DuckDB over the same tables.

Checked on the sf0.01 store and on the small odd copy (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from oracle import assert_same
from panelcast.plans import cleaning, downturns, ingest, panels, profiles, real_time, revisions

CASES = {
    "observations_latest": (ingest.observations_latest, ingest.OBSERVATIONS_LATEST_SQL,
                            ["area_id", "series_code", "field", "obs_date"]),
    "series_scan": (ingest.series_scan, ingest.SERIES_SCAN_SQL, ["area_id", "obs_date"]),
    "resample_last": (ingest.resample_last, ingest.RESAMPLE_LAST_SQL,
                      ["area_id", "series_code", "field", "quarter_end"]),
    "claims_quarterly_mean": (ingest.claims_quarterly_mean, ingest.CLAIMS_QUARTERLY_MEAN_SQL,
                              ["area_code", "quarter_start"]),
    "claims_ingest": (ingest.claims_ingest, ingest.CLAIMS_INGEST_SQL, ["area_code", "week_end"]),
    "indicator_files_ingest": (ingest.indicator_files_ingest, ingest.INDICATOR_FILES_INGEST_SQL,
                               ["series_code", "area_code", "obs_date"]),
    "catalog_check": (ingest.catalog_check, ingest.CATALOG_CHECK_SQL, ["obs_id"]),
    "indicator_coverage": (ingest.indicator_coverage, ingest.INDICATOR_COVERAGE_SQL,
                           ["area_id", "series_code", "field"]),
    "quarterly_panel_build": (panels.quarterly_panel_build, panels.QUARTERLY_PANEL_SQL,
                              ["area_id", "quarter_start"]),
    "extended_panel_build": (panels.extended_panel_build, panels.EXTENDED_PANEL_SQL,
                             ["area_id", "quarter_start"]),
    "survey_anchored_panel": (panels.survey_anchored_panel, panels.SURVEY_ANCHORED_PANEL_SQL,
                              ["area_id", "quarter_start"]),
    "gdp_growth_target": (panels.gdp_growth_target, panels.GDP_GROWTH_TARGET_SQL,
                          ["area_id", "obs_date"]),
    "pct_change_features": (panels.pct_change_features, panels.PCT_CHANGE_FEATURES_SQL,
                            ["area_id", "quarter_start"]),
    "growth_vs_indicators": (panels.growth_vs_indicators, panels.GROWTH_VS_INDICATORS_SQL,
                             ["area_id", "quarter_label"]),
    "first_rows": (panels.first_rows, panels.FIRST_ROWS_SQL, ["area_id", "rank"]),
    "latest_rows": (panels.latest_rows, panels.LATEST_ROWS_SQL, ["area_id"]),
    "smallest_growth": (panels.smallest_growth, panels.SMALLEST_GROWTH_SQL, ["area_id", "rank"]),
    "real_time_panel": (real_time.real_time_panel, real_time.REAL_TIME_PANEL_SQL, ["area_id", "quarter_start"]),
    "downturn_periods": (downturns.downturn_periods, downturns.DOWNTURN_PERIODS_SQL, ["area_id", "first_quarter"]),
    "first_release_reliability": (revisions.first_release_reliability, revisions.FIRST_RELEASE_RELIABILITY_SQL,
                                  ["series_code", "field"]),
    "null_counts": (profiles.null_counts, profiles.NULL_COUNTS_SQL, ["column_name"]),
    "non_null_counts": (profiles.non_null_counts, profiles.NON_NULL_COUNTS_SQL,
                        ["gdp_sign", "column_name"]),
    "schema_profile": (profiles.schema_profile, profiles.SCHEMA_PROFILE_SQL, ["column_name"]),
    "column_stats": (profiles.column_stats, profiles.COLUMN_STATS_SQL, ["column_name"]),
    "describe": (profiles.describe, profiles.DESCRIBE_SQL, ["column_name"]),
    "correlation_matrix": (profiles.correlation_matrix, profiles.CORRELATION_MATRIX_SQL,
                           ["col_a", "col_b"]),
    "area_correlations": (profiles.area_correlations, profiles.AREA_CORRELATIONS_SQL,
                          ["area_id", "indicator"]),
    "lead_lag_correlations": (profiles.lead_lag_correlations, profiles.LEAD_LAG_CORRELATIONS_SQL,
                              ["area_id", "indicator", "lead_quarters"]),
    "count_distinct": (profiles.count_distinct, profiles.COUNT_DISTINCT_SQL, ["column_name"]),
    "growth_histogram": (profiles.growth_histogram, profiles.GROWTH_HISTOGRAM_SQL, ["bin"]),
    "growth_quantiles": (profiles.growth_quantiles, profiles.GROWTH_QUANTILES_SQL, ["area_id"]),
    "direction_share": (profiles.direction_share, profiles.DIRECTION_SHARE_SQL, ["area_id"]),
    "persistence_metrics": (profiles.persistence_metrics, profiles.PERSISTENCE_METRICS_SQL,
                            ["area_id"]),
    "complete_cases": (cleaning.complete_cases, cleaning.COMPLETE_CASES_SQL,
                       ["area_id", "quarter_start"]),
    "trim_outliers": (cleaning.trim_outliers, cleaning.TRIM_OUTLIERS_SQL, ["area_id", "quarter_start"]),
    "outlier_rows": (cleaning.outlier_rows, cleaning.OUTLIER_ROWS_SQL, ["area_id", "quarter_start"]),
    "growth_band_flags": (cleaning.growth_band_flags, cleaning.GROWTH_BAND_FLAGS_SQL,
                          ["area_id", "quarter_start"]),
    "train_test_split": (cleaning.train_test_split, cleaning.TRAIN_TEST_SPLIT_SQL, ["area_id", "quarter_start"]),
    "kfold_assign": (cleaning.kfold_assign, cleaning.KFOLD_ASSIGN_SQL, ["area_id", "quarter_start"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, store):
    base_dir = request.getfixturevalue(store)
    job, sql, key = CASES[name]
    n = assert_same(job(spark, base_dir), base_dir, sql, key, rel=1e-9, abs_=1e-9)
    assert n > 0
