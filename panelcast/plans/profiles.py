"""Profiles of the quarterly panel: what is missing, how values spread, how
columns move together, and how a naive forecast scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import profile
from panelcast.operators.metrics import regression_metrics
from panelcast.operators.series import ordered_window
from panelcast.plans.panel import PANEL_COLUMNS
from panelcast.plans.panels import QUARTERLY_PANEL_SQL, panel

# The numeric panel columns that are profiled value by value.
NUMERIC_COLUMNS = (
    "gdp",
    "gdp_growth",
    "avg_hours",
    "weekly_claims",
    "ism_neworder",
    "new_orders",
    "building_permits",
    "equity_composite",
    "spread_10y_ff",
    "consumer_confidence",
    "equity_change",
)

# The indicators correlated with growth per area.
INDICATORS = (
    "avg_hours",
    "weekly_claims",
    "ism_neworder",
    "new_orders",
    "building_permits",
    "equity_composite",
    "spread_10y_ff",
    "consumer_confidence",
    "equity_change",
)

# How many quarters after an indicator reading its growth pair is taken.
GROWTH_LEADS = (0, 1, 2, 3, 4)

GROWTH_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
GROWTH_QUANTILE_NAMES = ("q05", "q25", "q50", "q75", "q95")


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values in each panel column, with the panel's row count."""
    return profile.null_counts(panel(spark, base_dir), PANEL_COLUMNS)


def non_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present values per panel column among the quarters of each growth direction."""
    columns = [c for c in PANEL_COLUMNS if c != "gdp_sign"]
    return profile.non_null_counts(panel(spark, base_dir), "gdp_sign", columns)


def schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, position, type and present values of every panel column."""
    return profile.schema_profile(panel(spark, base_dir))


def column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, exact median and all modes of each numeric panel column."""
    return profile.column_stats(panel(spark, base_dir), NUMERIC_COLUMNS)


def describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of each numeric panel column."""
    return profile.describe(panel(spark, base_dir), NUMERIC_COLUMNS)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of numeric panel columns."""
    return profile.correlation_matrix(panel(spark, base_dir), NUMERIC_COLUMNS)


def area_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area, Pearson r of each indicator with growth."""
    return profile.correlations_with(panel(spark, base_dir), "gdp_growth", INDICATORS, ["area_id"])


def lead_lag_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area, Pearson r of each indicator with growth 0 to 4 quarters later.

    A leading indicator should correlate with growth that comes after it, not
    only with growth of the same quarter; lead 0 equals ``area_correlations``.
    Quarters are matched by calendar, so a quarter missing from the panel drops
    its pairs rather than pairing readings with the wrong quarter's growth.
    """
    p = panel(spark, base_dir).withColumn(
        "_quarter_index", F.year("quarter_start") * 4 + F.quarter("quarter_start") - 1
    )
    return profile.lead_correlations(
        p, "gdp_growth", INDICATORS, ["area_id"], "_quarter_index", GROWTH_LEADS
    )


def count_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct present values in each panel column."""
    return profile.count_distinct(panel(spark, base_dir), PANEL_COLUMNS)


def growth_histogram(spark: SparkSession, base_dir: str, bins: int = 100) -> DataFrame:
    """Growth counts in equal-width bins, the table behind the distribution chart."""
    return profile.histogram(panel(spark, base_dir), "gdp_growth", bins)


def growth_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interpolated growth quantiles per area."""
    return profile.quantiles_by_key(
        panel(spark, base_dir), "gdp_growth", ["area_id"], GROWTH_QUANTILES, GROWTH_QUANTILE_NAMES
    )


def approx_growth_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth quantiles per area from a bounded-memory sketch, for very long histories."""
    return profile.quantiles_by_key(
        panel(spark, base_dir),
        "gdp_growth",
        ["area_id"],
        GROWTH_QUANTILES,
        GROWTH_QUANTILE_NAMES,
        approximate=True,
    )


def direction_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area, shares of quarters with rising and with falling output."""
    return profile.direction_shares(panel(spark, base_dir), "gdp_sign", ["area_id"])


def persistence_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error measures of 'growth equals last quarter's growth' per area."""
    p = panel(spark, base_dir)
    w = ordered_window(["area_id"], "quarter_start")
    naive = p.withColumn("prediction", F.lag("gdp_growth", 1).over(w))
    return regression_metrics(naive, "gdp_growth", "prediction", keys=["area_id"], n_features=1)


def _panel_cte() -> str:
    return f"WITH panel AS ({QUARTERLY_PANEL_SQL})\n"


NULL_COUNTS_SQL = _panel_cte() + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) AS n_rows FROM panel"
    for c in PANEL_COLUMNS
)

NON_NULL_COUNTS_SQL = _panel_cte() + "\nUNION ALL\n".join(
    f"SELECT gdp_sign, '{c}' AS column_name, count({c}) AS present, count(*) AS n_rows "
    f"FROM panel WHERE gdp_sign IS NOT NULL GROUP BY gdp_sign"
    for c in PANEL_COLUMNS
    if c != "gdp_sign"
)

_TYPE_NAMES = {
    "area_id": "bigint",
    "quarter_start": "date",
    "year": "int",
    "quarter": "int",
    "gdp_sign": "int",
}

SCHEMA_PROFILE_SQL = _panel_cte() + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i} AS position, '{_TYPE_NAMES.get(c, 'double')}' AS data_type, "
    f"count({c}) AS non_null, count(*) AS n_rows FROM panel"
    for i, c in enumerate(PANEL_COLUMNS)
)

COUNT_DISTINCT_SQL = _panel_cte() + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM panel" for c in PANEL_COLUMNS
)

DESCRIBE_SQL = _panel_cte() + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25)::DOUBLE AS q25, "
    f"quantile_cont({c}, 0.5)::DOUBLE AS q50, quantile_cont({c}, 0.75)::DOUBLE AS q75, "
    f"max({c})::DOUBLE AS max FROM panel"
    for c in NUMERIC_COLUMNS
)

COLUMN_STATS_SQL = (
    _panel_cte()
    + ", long AS ("
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {c}::DOUBLE AS value FROM panel" for c in NUMERIC_COLUMNS
    )
    + """),
moments AS (SELECT column_name, avg(value) AS mean, quantile_cont(value, 0.5) AS median
            FROM long GROUP BY column_name),
counts AS (SELECT column_name, value, count(*) AS c FROM long WHERE value IS NOT NULL GROUP BY ALL),
top AS (SELECT column_name, max(c) AS mode_count FROM counts GROUP BY column_name),
modes AS (SELECT t.column_name, t.mode_count, list(c.value ORDER BY c.value) AS modes
          FROM top t JOIN counts c ON c.column_name = t.column_name AND c.c = t.mode_count
          GROUP BY ALL)
SELECT m.column_name, m.mean, m.median,
       coalesce(d.modes, []::DOUBLE[]) AS modes, coalesce(d.mode_count, 0) AS mode_count
FROM moments m LEFT JOIN modes d USING (column_name)
"""
)


def _corr_sql(a: str, b: str) -> str:
    pair = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (
        f"CASE WHEN count(*) FILTER (WHERE {pair}) < 2 "
        f"OR var_pop({a}) FILTER (WHERE {pair}) = 0 OR var_pop({b}) FILTER (WHERE {pair}) = 0 "
        f"THEN NULL ELSE corr({a}, {b}) END"
    )


CORRELATION_MATRIX_SQL = _panel_cte() + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr_sql(a, b)} AS r, "
    f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n_pairs FROM panel"
    for a in NUMERIC_COLUMNS
    for b in NUMERIC_COLUMNS
)

AREA_CORRELATIONS_SQL = _panel_cte() + "\nUNION ALL\n".join(
    f"SELECT area_id, '{c}' AS indicator, {_corr_sql(c, 'gdp_growth')} AS r, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND gdp_growth IS NOT NULL) AS n_pairs "
    f"FROM panel GROUP BY area_id"
    for c in INDICATORS
)

LEAD_LAG_CORRELATIONS_SQL = (
    _panel_cte()
    + ", numbered AS (SELECT *, year(quarter_start) * 4 + quarter(quarter_start) - 1 AS qn FROM panel),\n"
    + "pairs AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT a.*, {k} AS lead_quarters, b.gdp_growth AS growth_ahead FROM numbered a "
        f"LEFT JOIN numbered b ON b.area_id = a.area_id AND b.qn = a.qn + {k}"
        for k in GROWTH_LEADS
    )
    + ")\n"
    + "\nUNION ALL\n".join(
        f"SELECT area_id, '{c}' AS indicator, lead_quarters, {_corr_sql(c, 'growth_ahead')} AS r, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND growth_ahead IS NOT NULL) AS n_pairs "
        f"FROM pairs GROUP BY area_id, lead_quarters"
        for c in INDICATORS
    )
)

GROWTH_QUANTILES_SQL = _panel_cte() + """
SELECT area_id, count(gdp_growth) AS n,
       quantile_cont(gdp_growth, 0.05) AS q05, quantile_cont(gdp_growth, 0.25) AS q25,
       quantile_cont(gdp_growth, 0.5) AS q50, quantile_cont(gdp_growth, 0.75) AS q75,
       quantile_cont(gdp_growth, 0.95) AS q95
FROM panel WHERE gdp_growth IS NOT NULL GROUP BY area_id
"""

DIRECTION_SHARE_SQL = _panel_cte() + """
SELECT area_id, count(*) AS n_rows,
       (count(*) FILTER (WHERE gdp_sign = 1))::DOUBLE / count(*) AS share_up,
       (count(*) FILTER (WHERE gdp_sign = -1))::DOUBLE / count(*) AS share_down
FROM panel GROUP BY area_id
"""

GROWTH_HISTOGRAM_SQL = _panel_cte() + """,
v AS (SELECT gdp_growth AS x FROM panel WHERE gdp_growth IS NOT NULL),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM v HAVING count(*) > 0),
binned AS (SELECT least(floor((x - lo) / ((hi - lo) / 100.0)) + 1, 100)::INTEGER AS bin
           FROM v, b),
counts AS (SELECT bin, count(*) AS c FROM binned GROUP BY bin)
SELECT s.bin::INTEGER AS bin, lo + (s.bin - 1) * ((hi - lo) / 100.0) AS lower,
       lo + s.bin * ((hi - lo) / 100.0) AS upper, coalesce(c, 0) AS count
FROM b, range(1, 101) s(bin) LEFT JOIN counts USING (bin)
"""

PERSISTENCE_METRICS_SQL = _panel_cte() + """,
pairs AS (
  SELECT area_id, gdp_growth AS y,
         lag(gdp_growth) OVER (PARTITION BY area_id ORDER BY quarter_start) AS p
  FROM panel),
e AS (SELECT area_id, y, y - p AS e FROM pairs WHERE y IS NOT NULL AND p IS NOT NULL),
m AS (SELECT area_id, count(*) AS n, avg(e * e) AS mse, var_pop(y) AS vy, var_pop(e) AS ve,
             max(abs(e)) AS max_error, quantile_cont(abs(e), 0.5) AS median_abs_error
      FROM e GROUP BY area_id)
SELECT area_id, n, mse, sqrt(mse) AS rmse,
       CASE WHEN vy = 0 THEN (CASE WHEN mse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - mse / vy END AS r2,
       CASE WHEN n <= 2 THEN NULL
            ELSE 1 - (1 - (CASE WHEN vy = 0 THEN (CASE WHEN mse = 0 THEN 1.0 ELSE 0.0 END)
                                ELSE 1 - mse / vy END)) * (n - 1) / (n - 2) END AS adjusted_r2,
       CASE WHEN vy = 0 THEN (CASE WHEN ve = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - ve / vy END
           AS explained_variance,
       max_error, median_abs_error
FROM m
"""
