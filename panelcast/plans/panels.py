"""Jobs that build quarterly panels and read from them.

``quarterly_panel_build`` writes the base panel; the other jobs derive from the
same lazy plan. The SQL constants state what each job returns in plain SQL
over the store's tables (registered as views under their names); the tests
compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import days_since_epoch, growth_sign, quarter_label
from panelcast.operators.series import annualized_growth, ordered_window, with_pct_changes
from panelcast.operators.topk import first_per_key, last_per_key, smallest_per_key
from panelcast.plans.ingest import write_table
from panelcast.plans.panel import (
    build_panel,
    extend_panel,
    file_indicators,
    survey_anchored,
)
from panelcast.sources.store import current_readings
from panelcast.sources.tables import Store
from panelcast.workspace import new_folder

PCT_CHANGE_COLUMNS = (
    "weekly_claims",
    "ism_neworder",
    "new_orders",
    "building_permits",
    "consumer_confidence",
)


def panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarterly panel as a lazy plan over the store."""
    store = Store(spark, base_dir)
    return build_panel(store.observations, store.claim_weeks, store.areas)


def extended_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarterly panel plus the four file indicators, as a lazy plan."""
    store = Store(spark, base_dir)
    files = file_indicators(store.indicator_files, store.series_catalog, store.areas)
    return extend_panel(panel(spark, base_dir), files)


def quarterly_panel_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write the quarterly panel; return the stored table."""
    return write_table(panel(spark, base_dir), f"{new_folder(spark, 'quarterly_panel')}/panel")


def extended_panel_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write the extended panel; return the stored table."""
    return write_table(
        extended_panel(spark, base_dir), f"{new_folder(spark, 'extended_panel')}/panel"
    )


def survey_anchored_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter-end indicators enter a quarter only where the purchasing survey has a reading."""
    return survey_anchored(panel(spark, base_dir)).select(
        "area_id",
        "quarter_start",
        "ism_neworder",
        "new_orders",
        "building_permits",
        "equity_composite",
        "spread_10y_ff",
        "consumer_confidence",
        "equity_change",
    )


def growth_target(observations: DataFrame) -> DataFrame:
    """Annualized growth of each real-output reading on the area's previous reading."""
    rows = observations.where(
        (F.col("series_code") == "gdp_real") & (F.col("field") == "value")
    )
    readings = current_readings(rows, columns=("area_id", "series_code", "field", "obs_date", "value"))
    w = ordered_window(["area_id"], "obs_date")
    growth = annualized_growth("value", w)
    return readings.select(
        "area_id",
        "obs_date",
        F.col("value").alias("gdp"),
        growth.alias("growth"),
    ).withColumn("sign", growth_sign("growth"))


def gdp_growth_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """The models' label per area and reading date."""
    return growth_target(Store(spark, base_dir).observations)


def pct_change_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent change on the previous quarter for five indicators, gaps carried forward."""
    out = with_pct_changes(panel(spark, base_dir), PCT_CHANGE_COLUMNS, ["area_id"], "quarter_start")
    return out.select("area_id", "quarter_start", *[f"{c}_pct" for c in PCT_CHANGE_COLUMNS])


def growth_vs_indicators(spark: SparkSession, base_dir: str, after_year: int = 2005) -> DataFrame:
    """Growth beside chosen indicators per quarter after ``after_year``.

    Growth is computed on the whole panel first; the date filter comes after
    the window so the first kept quarter still has its growth.
    """
    p = panel(spark, base_dir)
    kept = p.where(F.col("quarter_start") > F.make_date(F.lit(after_year), F.lit(12), F.lit(31)))
    return kept.select(
        "area_id",
        quarter_label("quarter_start").alias("quarter_label"),
        "quarter",
        days_since_epoch("quarter_start").alias("days_since_epoch"),
        "gdp_growth",
        "ism_neworder",
        "weekly_claims",
    )


def first_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` panel quarters of each area."""
    top = first_per_key(panel(spark, base_dir), ["area_id"], ["quarter_start"], n)
    return top.select("area_id", "rank", "quarter_start", "gdp", "gdp_growth")


def latest_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each area's latest panel quarter, nulls kept."""
    last = last_per_key(panel(spark, base_dir), ["area_id"], "quarter_start")
    return last.select(
        "area_id", "quarter_start", "gdp", "gdp_growth", "ism_neworder", "weekly_claims", "equity_change"
    )


def smallest_growth(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` weakest quarters of growth per area; equal values by earlier quarter."""
    top = smallest_per_key(panel(spark, base_dir), ["area_id"], "gdp_growth", ["quarter_start"], n)
    return top.select("area_id", "rank", "quarter_start", "gdp_growth")


# Current readings: the latest release per reading key, NaN as NULL.
CURRENT_READINGS_SQL = """
SELECT obs_id, area_id, series_code, field, obs_date, vintage, loaded_at,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY area_id, series_code, field, obs_date
      ORDER BY vintage DESC, loaded_at DESC, obs_id DESC) AS rn
  FROM observations)
WHERE rn = 1
"""

# The quarterly panel, stated one indicator at a time.
QUARTERLY_PANEL_SQL = f"""
WITH readings AS ({CURRENT_READINGS_SQL}),
q AS (
  SELECT area_id, series_code, field, obs_date, value,
         CAST(date_trunc('quarter', obs_date) AS DATE) AS quarter_start
  FROM readings),
pick_latest AS (
  SELECT area_id, quarter_start, series_code, field, value FROM (
    SELECT *, row_number() OVER (
        PARTITION BY area_id, quarter_start, series_code, field ORDER BY obs_date DESC) AS rn
    FROM q)
  WHERE rn = 1),
pick_last AS (
  SELECT area_id, quarter_start, series_code, field, value FROM (
    SELECT *, row_number() OVER (
        PARTITION BY area_id, quarter_start, series_code, field ORDER BY obs_date DESC) AS rn
    FROM q WHERE value IS NOT NULL)
  WHERE rn = 1),
claims AS (
  SELECT a.area_id,
         CAST(strptime(l.quarter_start_text, '%Y-%m-%d') AS DATE) AS quarter_start,
         avg(CASE WHEN isnan(l.initial_claims) THEN NULL ELSE l.initial_claims END) AS weekly_claims
  FROM (SELECT DISTINCT upper(regexp_replace(area_code, '^\\s+|\\s+$', '', 'g')) AS area_code,
               week_text, initial_claims, quarter_text, quarter_start_text, footnote
        FROM claim_weeks) l
  JOIN areas a ON a.area_code = l.area_code
  WHERE try_strptime(l.quarter_start_text, '%Y-%m-%d') IS NOT NULL
  GROUP BY ALL
  HAVING avg(CASE WHEN isnan(l.initial_claims) THEN NULL ELSE l.initial_claims END) IS NOT NULL),
base AS (
  SELECT g.area_id, g.quarter_start, g.value AS gdp,
         h.value AS avg_hours,
         c.weekly_claims,
         i.value AS ism_neworder,
         o.value AS new_orders,
         b.value AS building_permits,
         e.value AS equity_composite,
         s.value AS spread_10y_ff,
         cc.value AS consumer_confidence
  FROM pick_latest g
  LEFT JOIN pick_latest h ON h.area_id = g.area_id AND h.quarter_start = g.quarter_start
       AND h.series_code = 'avg_hours' AND h.field = 'value'
  LEFT JOIN claims c ON c.area_id = g.area_id AND c.quarter_start = g.quarter_start
  LEFT JOIN pick_last i ON i.area_id = g.area_id AND i.quarter_start = g.quarter_start
       AND i.series_code = 'ism_new_orders' AND i.field = 'index'
  LEFT JOIN pick_last o ON o.area_id = g.area_id AND o.quarter_start = g.quarter_start
       AND o.series_code = 'new_orders' AND o.field = 'value'
  LEFT JOIN pick_last b ON b.area_id = g.area_id AND b.quarter_start = g.quarter_start
       AND b.series_code = 'building_permits' AND b.field = 'value'
  LEFT JOIN pick_last e ON e.area_id = g.area_id AND e.quarter_start = g.quarter_start
       AND e.series_code = 'equity_composite' AND e.field = 'composite'
  LEFT JOIN pick_last s ON s.area_id = g.area_id AND s.quarter_start = g.quarter_start
       AND s.series_code = 'spread_10y_ff' AND s.field = 'value'
  LEFT JOIN pick_last cc ON cc.area_id = g.area_id AND cc.quarter_start = g.quarter_start
       AND cc.series_code = 'consumer_confidence' AND cc.field = 'value'
  WHERE g.series_code = 'gdp_real' AND g.field = 'value'),
lagged AS (
  SELECT *,
         lag(gdp) OVER w AS prev_gdp,
         last_value(equity_composite IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eq_filled
  FROM base
  WINDOW w AS (PARTITION BY area_id ORDER BY quarter_start)),
grown AS (
  SELECT *,
         CASE WHEN prev_gdp IS NULL OR prev_gdp = 0 OR gdp IS NULL THEN NULL
              ELSE pow(gdp / prev_gdp, 4) - 1 END AS gdp_growth,
         lag(eq_filled) OVER (PARTITION BY area_id ORDER BY quarter_start) AS prev_eq
  FROM lagged)
SELECT area_id, quarter_start,
       CAST(year(quarter_start) AS INTEGER) AS year,
       CAST(quarter(quarter_start) AS INTEGER) AS quarter,
       gdp, gdp_growth, CAST(sign(gdp_growth) AS INTEGER) AS gdp_sign,
       avg_hours, weekly_claims, ism_neworder, new_orders, building_permits,
       equity_composite, spread_10y_ff, consumer_confidence,
       CASE WHEN prev_eq IS NULL OR prev_eq = 0 OR eq_filled IS NULL THEN NULL
            ELSE eq_filled / prev_eq - 1 END AS equity_change
FROM grown
"""

GDP_GROWTH_TARGET_SQL = f"""
WITH r AS ({CURRENT_READINGS_SQL}),
g AS (
  SELECT area_id, obs_date, value AS gdp,
         lag(value) OVER (PARTITION BY area_id ORDER BY obs_date) AS prev
  FROM r WHERE series_code = 'gdp_real' AND field = 'value'),
grown AS (
  SELECT area_id, obs_date, gdp,
         CASE WHEN prev IS NULL OR prev = 0 OR gdp IS NULL THEN NULL
              ELSE pow(gdp / prev, 4) - 1 END AS growth
  FROM g)
SELECT area_id, obs_date, gdp, growth, CAST(sign(growth) AS INTEGER) AS sign FROM grown
"""

_PANEL_CTE = f"WITH panel AS ({QUARTERLY_PANEL_SQL})\n"


def _pct_sql(c: str) -> str:
    return (
        f"CASE WHEN lag(f_{c}) OVER w IS NULL OR lag(f_{c}) OVER w = 0 OR f_{c} IS NULL THEN NULL "
        f"ELSE f_{c} / lag(f_{c}) OVER w - 1 END AS {c}_pct"
    )


PCT_CHANGE_FEATURES_SQL = (
    _PANEL_CTE
    + ", filled AS (SELECT area_id, quarter_start, "
    + ", ".join(
        f"last_value({c} IGNORE NULLS) OVER (PARTITION BY area_id ORDER BY quarter_start "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f_{c}"
        for c in PCT_CHANGE_COLUMNS
    )
    + " FROM panel)\nSELECT area_id, quarter_start, "
    + ", ".join(_pct_sql(c) for c in PCT_CHANGE_COLUMNS)
    + " FROM filled WINDOW w AS (PARTITION BY area_id ORDER BY quarter_start)"
)

GROWTH_VS_INDICATORS_SQL = _PANEL_CTE + """
SELECT area_id, year::VARCHAR || '-Q' || quarter::VARCHAR AS quarter_label, quarter,
       CAST(quarter_start - DATE '1970-01-01' AS INTEGER) AS days_since_epoch,
       gdp_growth, ism_neworder, weekly_claims
FROM panel WHERE quarter_start > DATE '2005-12-31'
"""

FIRST_ROWS_SQL = _PANEL_CTE + """
SELECT * FROM (
  SELECT area_id, CAST(row_number() OVER (PARTITION BY area_id ORDER BY quarter_start) AS INTEGER) AS rank,
         quarter_start, gdp, gdp_growth
  FROM panel) WHERE rank <= 5
"""

LATEST_ROWS_SQL = _PANEL_CTE + """
SELECT area_id, quarter_start, gdp, gdp_growth, ism_neworder, weekly_claims, equity_change FROM (
  SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY quarter_start DESC) AS rn FROM panel)
WHERE rn = 1
"""

SMALLEST_GROWTH_SQL = _PANEL_CTE + """
SELECT * FROM (
  SELECT area_id,
         CAST(row_number() OVER (PARTITION BY area_id ORDER BY gdp_growth, quarter_start) AS INTEGER) AS rank,
         quarter_start, gdp_growth
  FROM panel WHERE gdp_growth IS NOT NULL) WHERE rank <= 5
"""

SURVEY_ANCHORED_PANEL_SQL = _PANEL_CTE + """,
masked AS (
  SELECT area_id, quarter_start, ism_neworder,
         CASE WHEN ism_neworder IS NOT NULL THEN new_orders END AS new_orders,
         CASE WHEN ism_neworder IS NOT NULL THEN building_permits END AS building_permits,
         CASE WHEN ism_neworder IS NOT NULL THEN equity_composite END AS equity_composite,
         CASE WHEN ism_neworder IS NOT NULL THEN spread_10y_ff END AS spread_10y_ff,
         CASE WHEN ism_neworder IS NOT NULL THEN consumer_confidence END AS consumer_confidence
  FROM panel),
filled AS (
  SELECT *, last_value(equity_composite IGNORE NULLS) OVER (
      PARTITION BY area_id ORDER BY quarter_start
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eq
  FROM masked),
lagged AS (
  SELECT *, lag(eq) OVER (PARTITION BY area_id ORDER BY quarter_start) AS prev_eq FROM filled)
SELECT area_id, quarter_start, ism_neworder, new_orders, building_permits, equity_composite,
       spread_10y_ff, consumer_confidence,
       CASE WHEN prev_eq IS NULL OR prev_eq = 0 OR eq IS NULL THEN NULL ELSE eq / prev_eq - 1 END
           AS equity_change
FROM lagged
"""

EXTENDED_PANEL_SQL = _PANEL_CTE + """,
lines AS (
  SELECT c.panel_column, upper(regexp_replace(f.area_code, '^\\s+|\\s+$', '', 'g')) AS area_code,
         CAST(try_strptime(f.date_text, '%Y-%m-%d') AS DATE) AS obs_date,
         CASE WHEN isnan(f.value) THEN NULL ELSE f.value END AS value, f.line_no
  FROM indicator_files f JOIN series_catalog c ON c.source_file = f.file_name),
best AS (
  SELECT panel_column, a.area_id, obs_date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY panel_column, area_code, obs_date ORDER BY line_no DESC) AS rn
    FROM lines WHERE obs_date IS NOT NULL) l
  JOIN areas a ON a.area_code = l.area_code
  WHERE rn = 1)
SELECT p.*,
       (SELECT value FROM best b WHERE b.area_id = p.area_id AND b.obs_date = p.quarter_start
          AND b.panel_column = 'unemployment_rate') AS unemployment_rate,
       (SELECT value FROM best b WHERE b.area_id = p.area_id AND b.obs_date = p.quarter_start
          AND b.panel_column = 'core_price_change') AS core_price_change,
       (SELECT value FROM best b WHERE b.area_id = p.area_id AND b.obs_date = p.quarter_start
          AND b.panel_column = 'mortgage_service_ratio') AS mortgage_service_ratio,
       (SELECT value FROM best b WHERE b.area_id = p.area_id AND b.obs_date = p.quarter_start
          AND b.panel_column = 'housing_months_supply') AS housing_months_supply
FROM panel p
"""
