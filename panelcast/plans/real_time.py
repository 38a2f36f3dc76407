"""The quarterly panel as forecasters saw it, before a quarter's output was first released."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions import quarter_start
from panelcast.operators.series import annualized_growth, ordered_window
from panelcast.plans.ingest import write_table
from panelcast.plans.panel import PANEL_KEY, PANEL_SERIES, panel_readings, quarterly_indicators
from panelcast.plans.panels import QUARTERLY_PANEL_SQL
from panelcast.sources.store import current_readings
from panelcast.sources.tables import Store
from panelcast.workspace import new_folder

#: The panel's indicators that have release dates; weekly claims have none.
KNOWN_INDICATORS = (
    "avg_hours",
    "ism_neworder",
    "new_orders",
    "building_permits",
    "equity_composite",
    "spread_10y_ff",
    "consumer_confidence",
)


def known_readings(observations: DataFrame) -> DataFrame:
    """What the panel's series read, for each area and quarter, the day before its output was first released.

    That day, ``known_before``, differs by area and quarter. It and all later steps share one shuffle by area
    and quarter. The quarter's output stays, as it tells the panel's rows.
    """
    code, field, _ = PANEL_SERIES["gdp"]
    is_output = (F.col("series_code") == code) & (F.col("field") == field)
    wanted = is_output
    for column in KNOWN_INDICATORS:
        wanted |= (F.col("series_code") == PANEL_SERIES[column][0]) & (F.col("field") == PANEL_SERIES[column][1])
    rows = observations.where(wanted).withColumn("quarter_start", quarter_start("obs_date"))
    released = F.min(F.when(is_output, F.col("vintage"))).over(Window.partitionBy(*PANEL_KEY))
    rows = rows.withColumn("known_before", released)
    known = rows.where(is_output | (F.col("vintage") < F.col("known_before")))
    return current_readings(
        known,
        columns=("area_id", "series_code", "field", "obs_date", "value"),
        key=("area_id", "quarter_start", "known_before", "series_code", "field", "obs_date"),
    )


def as_first_known(observations: DataFrame) -> DataFrame:
    """One row for each row of the quarterly panel: its growth by today's readings, ``known_before``, each
    indicator as known then, and ``n_known``, how many of them are present."""
    readings = known_readings(observations)
    known = quarterly_indicators(readings)
    first_day = readings.groupBy(*PANEL_KEY).agg(F.max("known_before").alias("known_before"))
    growth = annualized_growth("gdp", ordered_window(["area_id"], "quarter_start"))
    target = quarterly_indicators(panel_readings(observations)).select(*PANEL_KEY, growth.alias("gdp_growth"))
    panel = target.join(first_day, list(PANEL_KEY), "left").join(known.select(*PANEL_KEY, *KNOWN_INDICATORS), list(PANEL_KEY), "left")
    present = sum((F.col(c).isNotNull().cast("int") for c in KNOWN_INDICATORS), F.lit(0))
    return panel.select(*PANEL_KEY, "known_before", "gdp_growth", *KNOWN_INDICATORS, present.alias("n_known"))


def real_time_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write the panel of first-known indicators; return the stored table."""
    return write_table(as_first_known(Store(spark, base_dir).observations), f"{new_folder(spark, 'real_time_panel')}/panel")


REAL_TIME_PANEL_SQL = f"""
WITH panel AS ({QUARTERLY_PANEL_SQL}),
deliveries AS (
  SELECT *, CAST(date_trunc('quarter', obs_date) AS DATE) AS quarter_start FROM observations),
released AS (
  SELECT area_id, quarter_start, min(vintage) AS known_before
  FROM deliveries WHERE series_code = 'gdp_real' AND field = 'value' GROUP BY ALL),
known AS (
  SELECT area_id, quarter_start, series_code, obs_date, CASE WHEN NOT isnan(value) THEN value END AS value
  FROM (
    SELECT d.*, row_number() OVER (
        PARTITION BY area_id, series_code, field, obs_date ORDER BY vintage DESC, loaded_at DESC, obs_id DESC) AS rn
    FROM deliveries d JOIN released r USING (area_id, quarter_start)
    WHERE d.vintage < r.known_before AND field = CASE series_code
        WHEN 'ism_new_orders' THEN 'index' WHEN 'equity_composite' THEN 'composite' ELSE 'value' END)
  WHERE rn = 1),
picked AS (
  SELECT area_id, quarter_start,
         max_by(struct_pack(v := value), obs_date) FILTER (series_code = 'avg_hours').v AS avg_hours,
         max_by(value, obs_date) FILTER (series_code = 'ism_new_orders' AND value IS NOT NULL) AS ism_neworder,
         max_by(value, obs_date) FILTER (series_code = 'new_orders' AND value IS NOT NULL) AS new_orders,
         max_by(value, obs_date) FILTER (series_code = 'building_permits' AND value IS NOT NULL) AS building_permits,
         max_by(value, obs_date) FILTER (series_code = 'equity_composite' AND value IS NOT NULL) AS equity_composite,
         max_by(value, obs_date) FILTER (series_code = 'spread_10y_ff' AND value IS NOT NULL) AS spread_10y_ff,
         max_by(value, obs_date) FILTER (series_code = 'consumer_confidence' AND value IS NOT NULL) AS consumer_confidence
  FROM known GROUP BY ALL)
SELECT p.area_id, p.quarter_start, r.known_before, p.gdp_growth,
       k.avg_hours, k.ism_neworder, k.new_orders, k.building_permits, k.equity_composite, k.spread_10y_ff,
       k.consumer_confidence,
       CAST((k.avg_hours IS NOT NULL)::INT + (k.ism_neworder IS NOT NULL)::INT + (k.new_orders IS NOT NULL)::INT
            + (k.building_permits IS NOT NULL)::INT + (k.equity_composite IS NOT NULL)::INT
            + (k.spread_10y_ff IS NOT NULL)::INT + (k.consumer_confidence IS NOT NULL)::INT AS INTEGER) AS n_known
FROM panel p
LEFT JOIN released r USING (area_id, quarter_start)
LEFT JOIN picked k USING (area_id, quarter_start)
"""
