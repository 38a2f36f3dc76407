"""How soon each series is first released, and how far later releases move the first number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import nan_to_null
from panelcast.operators.profile import exact_quantiles
from panelcast.sources.store import READING_KEY
from panelcast.sources.tables import Store
from panelcast.workspace import checkpoint_root

SERIES = ("series_code", "field")


def first_and_current(observations: DataFrame) -> DataFrame:
    """Each reading's ``first`` and ``current`` value and its ``lag_days`` from the period to the first release.

    Within a vintage the last delivery counts. Readings without one of the values are left out.
    """
    delivery = [F.col("loaded_at"), F.col("obs_id")]
    earliest = F.struct(-F.unix_date("vintage"), *delivery)
    value = F.struct(nan_to_null("value").alias("value"))
    periods = observations.groupBy(*READING_KEY).agg(
        F.max_by(value, earliest)["value"].alias("first"),
        F.max_by(value, F.struct("vintage", *delivery))["value"].alias("current"),
        F.date_diff(F.min("vintage"), F.col("obs_date")).alias("lag_days"),
    )
    return periods.where("first is not null and current is not null")


def release_reliability(observations: DataFrame) -> DataFrame:
    """One row per series and field; medians are exact, without gathering a series in one place."""
    checkpoint_root(observations.sparkSession)
    periods = first_and_current(observations).select(
        *SERIES,
        F.col("lag_days").cast("double").alias("lag_days"),
        (F.col("current") != F.col("first")).alias("revised"),
        (F.col("current") > F.col("first")).alias("up"),
        F.abs(F.try_divide(F.col("current") - F.col("first"), F.col("first"))).alias("change"),
    ).checkpoint()
    counts = periods.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.count_if("revised").alias("n_revised"),
        F.avg(F.when(F.col("revised"), F.col("up").cast("int"))).alias("share_up"),
    )
    measures = {"median_change": F.when(F.col("revised"), F.col("change")), "median_lag_days": F.col("lag_days")}
    for name, measure in measures.items():
        values = periods.select(F.to_json(F.struct(*SERIES)).alias("column_name"), measure.alias("value"))
        medians = exact_quantiles(values, [0.5]).select("column_name", F.col("quantile").alias(name))
        counts = counts.withColumn("column_name", F.to_json(F.struct(*SERIES))).join(medians, "column_name", "left")
        counts = counts.drop("column_name")
    return counts


def first_release_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series and field: release delay, share of revised periods, and size and direction of revisions."""
    return release_reliability(Store(spark, base_dir).observations)


FIRST_RELEASE_RELIABILITY_SQL = """
WITH o AS (SELECT *, CASE WHEN NOT isnan(value) THEN value END AS v FROM observations),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area_id, series_code, field, obs_date
                               ORDER BY vintage, loaded_at DESC, obs_id DESC) AS from_first,
            row_number() OVER (PARTITION BY area_id, series_code, field, obs_date
                               ORDER BY vintage DESC, loaded_at DESC, obs_id DESC) AS from_last
  FROM o),
periods AS (
  SELECT f.series_code, f.field, f.v AS first, l.v AS current, f.vintage - f.obs_date AS lag_days
  FROM ranked f JOIN ranked l USING (area_id, series_code, field, obs_date)
  WHERE f.from_first = 1 AND l.from_last = 1 AND f.v IS NOT NULL AND l.v IS NOT NULL)
SELECT series_code, field, count(*) AS n_periods, count(*) FILTER (current <> first) AS n_revised,
       avg(CASE WHEN current > first THEN 1.0 ELSE 0.0 END) FILTER (current <> first) AS share_up,
       median(abs((current - first) / first)) FILTER (current <> first AND first <> 0) AS median_change,
       CAST(median(lag_days) AS DOUBLE) AS median_lag_days
FROM periods GROUP BY ALL
"""
