"""Downturns: two or more quarters in a row in which an area's real output shrank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.series import ordered_window
from panelcast.plans.panels import QUARTERLY_PANEL_SQL, panel

#: Quarters of shrinking output that make a downturn.
LEAST_QUARTERS = 2


def downturns(p: DataFrame, least: int = LEAST_QUARTERS) -> DataFrame:
    """One row per longest unbroken run of at least ``least`` shrinking quarters of an area.

    A quarter that is missing from the panel or has no growth ends a run. Runs are numbered by a running
    count of the rows that do not continue one, so windows and the final grouping share one shuffle by area.
    """
    in_order = ordered_window(["area_id"], "quarter_start")
    shrinks = F.coalesce(F.col("gdp_sign") == -1, F.lit(False))
    p = p.select("area_id", "quarter_start", "gdp", "gdp_growth", shrinks.alias("_shrinks")).withColumns(
        {
            "_gdp_before": F.lag("gdp").over(in_order),
            "_next_in_line": F.lag("quarter_start").over(in_order) == F.add_months("quarter_start", -3),
            "_continues": F.lag("_shrinks").over(in_order),
            "_latest": F.max("quarter_start").over(Window.partitionBy("area_id")),
        }
    )
    starts = ~F.coalesce(F.col("_next_in_line") & F.col("_continues"), F.lit(False))
    runs = p.withColumn("_run", F.sum(starts.cast("int")).over(in_order)).where("_shrinks")
    found = runs.groupBy("area_id", "_run").agg(
        F.min("quarter_start").alias("first_quarter"),
        F.max("quarter_start").alias("last_quarter"),
        F.count(F.lit(1)).cast("int").alias("n_quarters"),
        (F.try_divide(F.max_by("gdp", "quarter_start"), F.min_by("_gdp_before", "quarter_start")) - 1).alias("output_change"),
        F.min(F.struct("gdp_growth", "quarter_start")).alias("_worst"),
        (F.max("quarter_start") == F.max("_latest")).alias("ongoing"),
    )
    return found.where(F.col("n_quarters") >= least).select(
        "area_id",
        "first_quarter",
        "last_quarter",
        "n_quarters",
        "output_change",
        F.col("_worst.quarter_start").alias("worst_quarter"),
        F.col("_worst.gdp_growth").alias("worst_growth"),
        "ongoing",
    )


def downturn_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each area's output shrank for two quarters or more, how deep it went and whether it lasts."""
    return downturns(panel(spark, base_dir))


DOWNTURN_PERIODS_SQL = f"""
WITH panel AS ({QUARTERLY_PANEL_SQL}),
p AS (
  SELECT *, lag(gdp) OVER w AS before, max(quarter_start) OVER (PARTITION BY area_id) AS latest
  FROM panel WINDOW w AS (PARTITION BY area_id ORDER BY quarter_start)),
-- In an unbroken run, the quarter's number minus its place among the shrinking quarters stays the same.
s AS (
  SELECT *, year(quarter_start) * 4 + quarter(quarter_start)
            - row_number() OVER (PARTITION BY area_id ORDER BY quarter_start) AS island
  FROM p WHERE gdp_sign = -1)
SELECT area_id, min(quarter_start) AS first_quarter, max(quarter_start) AS last_quarter,
       CAST(count(*) AS INTEGER) AS n_quarters,
       arg_max(gdp, quarter_start) / arg_min(before, quarter_start) - 1 AS output_change,
       arg_min(quarter_start, (gdp_growth, quarter_start)) AS worst_quarter, min(gdp_growth) AS worst_growth,
       max(quarter_start) = max(latest) AS ongoing
FROM s GROUP BY area_id, island HAVING count(*) >= 2
"""
