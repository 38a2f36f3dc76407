"""The quarterly panel: one row per area and quarter that holds a real-output reading.

How the panel is put together:

1. Current readings of the panel's series (filtered by series and field before
   the de-duplication, so the filter reaches the Parquet scan).
2. One aggregation by (area_id, quarter_start) picks every indicator at once
   with conditional ``max_by``: the reading with the latest date in the quarter
   (``latest``: even if null; ``last``: the latest non-null one). This replaces a
   chain of per-indicator joins with a single shuffle.
3. Quarterly mean claims, mapped from area codes to area ids, join on
   (area_id, quarter_start). The areas table grows with the data, so its join
   strategy is left to adaptive execution, which broadcasts it only when its
   measured size is under the broadcast threshold.
4. One window per area in quarter order adds the annualized growth, its sign
   and the equity change. A partition holds at most one row per quarter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions import calendar_quarter, calendar_year, growth_sign, quarter_start
from panelcast.operators.series import annualized_growth, filled_forward, ordered_window
from panelcast.sources import claims as claims_source
from panelcast.sources.indicator_files import parse_lines
from panelcast.sources.store import current_readings

PANEL_KEY = ("area_id", "quarter_start")

# Panel column -> (series_code, field, rule). ``latest``: the reading with the
# latest date in the quarter, even if null; ``last``: the latest non-null one.
PANEL_SERIES = {
    "gdp": ("gdp_real", "value", "latest"),
    "avg_hours": ("avg_hours", "value", "latest"),
    "ism_neworder": ("ism_new_orders", "index", "last"),
    "new_orders": ("new_orders", "value", "last"),
    "building_permits": ("building_permits", "value", "last"),
    "equity_composite": ("equity_composite", "composite", "last"),
    "spread_10y_ff": ("spread_10y_ff", "value", "last"),
    "consumer_confidence": ("consumer_confidence", "value", "last"),
}

PANEL_COLUMNS = (
    "area_id",
    "quarter_start",
    "year",
    "quarter",
    "gdp",
    "gdp_growth",
    "gdp_sign",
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

# Indicators that survey_anchored alignment nulls out where the survey is missing.
QUARTER_END_INDICATORS = (
    "new_orders",
    "building_permits",
    "equity_composite",
    "spread_10y_ff",
    "consumer_confidence",
)

# The four indicators read from the CSV files: panel column -> series_code.
FILE_INDICATORS = {
    "unemployment_rate": "unemployment_rate",
    "core_price_change": "core_price_change",
    "mortgage_service_ratio": "mortgage_service_ratio",
    "housing_months_supply": "housing_months_supply",
}


def in_panel() -> Column:
    """Whether an observation belongs to one of the panel's series."""
    wanted = None
    for code, field, _ in PANEL_SERIES.values():
        hit = (F.col("series_code") == code) & (F.col("field") == field)
        wanted = hit if wanted is None else wanted | hit
    return wanted


def panel_readings(observations: DataFrame) -> DataFrame:
    """Current readings of the panel's series, with their quarter."""
    rows = observations.where(in_panel())
    readings = current_readings(rows, columns=("area_id", "series_code", "field", "obs_date", "value"))
    return readings.withColumn("quarter_start", quarter_start("obs_date"))


def quarterly_indicators(readings: DataFrame) -> DataFrame:
    """One row per (area_id, quarter_start) holding a real-output reading."""
    aggs = []
    for column, (code, field, rule) in PANEL_SERIES.items():
        hit = (F.col("series_code") == code) & (F.col("field") == field)
        if rule == "last":
            hit = hit & F.col("value").isNotNull()
        aggs.append(F.max_by("value", F.when(hit, F.col("obs_date"))).alias(column))
    gdp_code, gdp_field, _ = PANEL_SERIES["gdp"]
    has_target = F.max(
        ((F.col("series_code") == gdp_code) & (F.col("field") == gdp_field)).cast("int")
    ).alias("_has_target")
    out = readings.groupBy(*PANEL_KEY).agg(has_target, *aggs)
    return out.where(F.col("_has_target") == 1).drop("_has_target")


def claims_by_area(claim_weeks: DataFrame, areas: DataFrame) -> DataFrame:
    """Quarterly mean claims keyed by area_id instead of the typed code."""
    means = claims_source.quarterly_mean(claim_weeks)
    ids = areas.select("area_id", "area_code")
    return means.join(ids, "area_code").select("area_id", "quarter_start", "weekly_claims")


def with_growth_columns(panel: DataFrame) -> DataFrame:
    """Add year, quarter, gdp_growth, gdp_sign and equity_change in one window pass."""
    w = ordered_window(["area_id"], "quarter_start")
    out = panel.withColumns(
        {
            "year": calendar_year("quarter_start"),
            "quarter": calendar_quarter("quarter_start"),
            "gdp_growth": annualized_growth("gdp", w),
            "_equity_filled": filled_forward("equity_composite", w),
        }
    )
    out = out.withColumns(
        {
            "gdp_sign": growth_sign("gdp_growth"),
            "equity_change": F.try_divide(
                F.col("_equity_filled"), F.lag("_equity_filled", 1).over(w)
            )
            - F.lit(1.0),
        }
    )
    return out.drop("_equity_filled")


def build_panel(observations: DataFrame, claim_weeks: DataFrame, areas: DataFrame) -> DataFrame:
    """The quarterly panel with the columns of ``PANEL_COLUMNS``, lazily."""
    return panel_with_claims(observations, claims_by_area(claim_weeks, areas))


def panel_with_claims(observations: DataFrame, claims: DataFrame) -> DataFrame:
    """:func:`build_panel` from quarterly mean claims that :func:`claims_by_area` has worked out."""
    indicators = quarterly_indicators(panel_readings(observations))
    panel = indicators.join(claims, list(PANEL_KEY), "left")
    return with_growth_columns(panel).select(*PANEL_COLUMNS)


def survey_anchored(panel: DataFrame) -> DataFrame:
    """Survey-anchored alignment: quarter-end indicators only where the survey has a reading.

    The equity change is recomputed on this panel's equity values.
    """
    masked = panel.withColumns(
        {c: F.when(F.col("ism_neworder").isNotNull(), F.col(c)) for c in QUARTER_END_INDICATORS}
    )
    w = ordered_window(["area_id"], "quarter_start")
    masked = masked.withColumn("_equity_filled", filled_forward("equity_composite", w))
    masked = masked.withColumn(
        "equity_change",
        F.try_divide(F.col("_equity_filled"), F.lag("_equity_filled", 1).over(w)) - F.lit(1.0),
    )
    return masked.drop("_equity_filled")


def file_indicators(
    indicator_files: DataFrame, series_catalog: DataFrame, areas: DataFrame
) -> DataFrame:
    """The four file indicators, one column each, per (area_id, obs_date)."""
    readings, _ = parse_lines(indicator_files, series_catalog)
    return wide_indicators(readings, areas)


def wide_indicators(readings: DataFrame, areas: DataFrame) -> DataFrame:
    """:func:`file_indicators` from lines that are parsed already."""
    readings = readings.where(F.col("series_code").isin(*FILE_INDICATORS.values()))
    ids = areas.select("area_id", F.col("area_code"))
    keyed = readings.join(ids, "area_code")
    wide = keyed.groupBy("area_id", "obs_date").pivot("series_code", list(FILE_INDICATORS.values())).agg(
        F.first("value")
    )
    return wide.select(
        "area_id",
        F.col("obs_date").alias("quarter_start"),
        *[F.col(code).cast("double").alias(col) for col, code in FILE_INDICATORS.items()],
    )


def extend_panel(panel: DataFrame, file_wide: DataFrame) -> DataFrame:
    """The panel's rows and columns, plus the four file indicators on the quarter's first day."""
    return panel.join(file_wide, list(PANEL_KEY), "left")
