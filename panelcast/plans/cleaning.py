"""Cleaning and sampling jobs for the tree model's rows.

Complete cases keep the rows where the label and the seven tree features are
all present; trimming keeps those whose growth lies within the area's 5th to
95th percentile band; the split and the folds are functions of the row keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.clean import complete_cases as keep_complete
from panelcast.operators.clean import in_band, with_band
from panelcast.operators.sampling import contiguous_folds, train_test_split as split_rows
from panelcast.plans.panels import QUARTERLY_PANEL_SQL, panel

LABEL = "gdp_growth"
TREE_FEATURES = (
    "weekly_claims",
    "quarter",
    "ism_neworder",
    "building_permits",
    "spread_10y_ff",
    "consumer_confidence",
    "equity_change",
)
# Sparse or unused columns set aside before dropping incomplete rows.
SET_ASIDE = ("avg_hours", "new_orders", "equity_composite", "gdp", "gdp_sign", "year")
COMPLETE_COLUMNS = ("area_id", "quarter_start", LABEL, *TREE_FEATURES)


def complete_rows(p: DataFrame) -> DataFrame:
    return keep_complete(p, [LABEL, *TREE_FEATURES], SET_ASIDE).select(*COMPLETE_COLUMNS)


def trimmed_rows(p: DataFrame, approximate: bool = False) -> DataFrame:
    """Complete cases within the area's growth band, with the bounds ``lo`` and ``hi``."""
    cases = complete_rows(p)
    return with_band(cases, LABEL, ["area_id"], approximate=approximate).where(in_band(LABEL))


def complete_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel rows usable by the tree model."""
    return complete_rows(panel(spark, base_dir))


def trim_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete cases whose growth lies within the area's 5th to 95th percentile band."""
    return trimmed_rows(panel(spark, base_dir)).select(*COMPLETE_COLUMNS)


def outlier_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete cases outside the area's band, with the bounds."""
    cases = complete_rows(panel(spark, base_dir))
    banded = with_band(cases, LABEL, ["area_id"])
    return banded.where(~in_band(LABEL)).select("area_id", "quarter_start", LABEL, "lo", "hi")


def approx_trim_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimming with approximate percentile bounds, for very long histories."""
    return trimmed_rows(panel(spark, base_dir), approximate=True).select(
        "area_id", "quarter_start", LABEL, "lo", "hi"
    )


def growth_band_flags(spark: SparkSession, base_dir: str, threshold: float = 0.0) -> DataFrame:
    """Per panel row: inside and outside the area's band, below and at least a threshold."""
    p = panel(spark, base_dir)
    banded = with_band(p, LABEL, ["area_id"])
    g = F.col(LABEL)
    return banded.select(
        "area_id",
        "quarter_start",
        in_band(LABEL).alias("in_band"),
        (~in_band(LABEL)).alias("out_band"),
        F.coalesce(g < F.lit(threshold), F.lit(False)).alias("below"),
        F.coalesce(g >= F.lit(threshold), F.lit(False)).alias("at_least"),
    )


def split_trimmed(p: DataFrame, test_share: float = 0.3, seed: int = 0) -> DataFrame:
    rows = trimmed_rows(p).select(*COMPLETE_COLUMNS)
    return split_rows(rows, ["area_id"], "quarter_start", test_share, seed)


def train_test_split(spark: SparkSession, base_dir: str, test_share: float = 0.3, seed: int = 0) -> DataFrame:
    """Seeded split of the trimmed complete cases with exact test sizes per area."""
    return split_trimmed(panel(spark, base_dir), test_share, seed).select(
        "area_id", "quarter_start", "is_test"
    )


def kfold_assign(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Contiguous fold numbers per area in quarter order."""
    rows = trimmed_rows(panel(spark, base_dir)).select(*COMPLETE_COLUMNS)
    return contiguous_folds(rows, ["area_id"], "quarter_start", k).select("area_id", "quarter_start", "fold")


_CASES_SQL = f"""WITH panel AS ({QUARTERLY_PANEL_SQL}),
cases AS (
  SELECT area_id, quarter_start, gdp_growth, weekly_claims, quarter, ism_neworder,
         building_permits, spread_10y_ff, consumer_confidence, equity_change
  FROM panel
  WHERE gdp_growth IS NOT NULL AND weekly_claims IS NOT NULL AND quarter IS NOT NULL
    AND ism_neworder IS NOT NULL AND building_permits IS NOT NULL AND spread_10y_ff IS NOT NULL
    AND consumer_confidence IS NOT NULL AND equity_change IS NOT NULL),
bounds AS (
  SELECT area_id, quantile_cont(gdp_growth, 0.05) AS lo, quantile_cont(gdp_growth, 0.95) AS hi
  FROM cases GROUP BY area_id)
"""

COMPLETE_CASES_SQL = _CASES_SQL + "SELECT * FROM cases"

TRIM_OUTLIERS_SQL = _CASES_SQL + """
SELECT c.* FROM cases c JOIN bounds b USING (area_id) WHERE c.gdp_growth BETWEEN b.lo AND b.hi
"""

OUTLIER_ROWS_SQL = _CASES_SQL + """
SELECT c.area_id, c.quarter_start, c.gdp_growth, b.lo, b.hi
FROM cases c JOIN bounds b USING (area_id) WHERE NOT (c.gdp_growth BETWEEN b.lo AND b.hi)
"""

KFOLD_ASSIGN_SQL = _CASES_SQL + """,
kept AS (SELECT c.* FROM cases c JOIN bounds b USING (area_id) WHERE c.gdp_growth BETWEEN b.lo AND b.hi)
SELECT area_id, quarter_start,
       (ntile(5) OVER (PARTITION BY area_id ORDER BY quarter_start) - 1)::INTEGER AS fold
FROM kept
"""

GROWTH_BAND_FLAGS_SQL = f"""WITH panel AS ({QUARTERLY_PANEL_SQL}),
bounds AS (
  SELECT area_id, quantile_cont(gdp_growth, 0.05) AS lo, quantile_cont(gdp_growth, 0.95) AS hi
  FROM panel WHERE gdp_growth IS NOT NULL GROUP BY area_id)
SELECT p.area_id, p.quarter_start,
       coalesce(p.gdp_growth BETWEEN b.lo AND b.hi, false) AS in_band,
       NOT coalesce(p.gdp_growth BETWEEN b.lo AND b.hi, false) AS out_band,
       coalesce(p.gdp_growth < 0, false) AS below,
       coalesce(p.gdp_growth >= 0, false) AS at_least
FROM panel p LEFT JOIN bounds b USING (area_id)
"""

TRAIN_TEST_SPLIT_SQL = _CASES_SQL + """,
kept AS (SELECT c.* FROM cases c JOIN bounds b USING (area_id) WHERE c.gdp_growth BETWEEN b.lo AND b.hi),
drawn AS (
  SELECT area_id, quarter_start,
         ('0x' || substr(md5('0:' || CAST(area_id AS VARCHAR) || ':' || CAST(quarter_start AS VARCHAR)), 1, 8))::BIGINT AS d,
         count(*) OVER (PARTITION BY area_id) AS n
  FROM kept)
SELECT area_id, quarter_start,
       row_number() OVER (PARTITION BY area_id ORDER BY d, quarter_start) <= (n * 3 + 9) // 10 AS is_test
FROM drawn
"""
