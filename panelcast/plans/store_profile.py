"""A statistical profile of every stored series, kept current from one summary per load month.

Summaries are appended to a table. A month that is summarized again gets new rows, and only its newest
ones count, so adding a month twice changes nothing. A refresh reads the deliveries from the latest
summarized month on, as that month may have grown since; the filter on the load time reaches the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.summaries import combine, summarize
from panelcast.sources.tables import Store
from panelcast.streaming.appended import AppendedTable
from panelcast.workspace import new_folder

SERIES = ("series_code", "field")
QUANTILES = {"q05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}
SUMMARY_SCHEMA = (
    "load_month date, series_code string, field string, n_rows bigint, n_values bigint, total double, "
    "minimum double, maximum double, entities binary, values binary, ranks binary, added_at timestamp"
)


def newest_of_month(summaries: DataFrame) -> DataFrame:
    """Of each month, series and field, the summary that was added last."""
    key = ["load_month", *SERIES]
    rest = [c for c in summaries.columns if c not in key]
    newest = summaries.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col("added_at")).alias("_newest"))
    return newest.select(*key, "_newest.*")


def summary_table(spark: SparkSession, path: str) -> AppendedTable:
    schema = spark.createDataFrame([], SUMMARY_SCHEMA).schema
    return AppendedTable(spark, path, schema, newest_of_month)


def add_months(table: AppendedTable, observations: DataFrame, months: Sequence[date] | None = None) -> None:
    """Summarize the deliveries loaded in ``months``, given by their first days, and add them to ``table``.

    Without ``months``, take the latest summarized month and all later ones; every month if there is none.
    """
    loaded = F.col("loaded_at")
    if months is not None:
        wanted = F.lit(False)
        for first in months:
            start = F.lit(first).cast("timestamp")
            wanted |= (loaded >= start) & (loaded < F.add_months(F.lit(first), 1).cast("timestamp"))
        observations = observations.where(wanted)
    elif latest := table.rows().agg(F.max("load_month")).first()[0]:
        observations = observations.where(loaded >= F.lit(latest).cast("timestamp"))
    rows = observations.withColumn("load_month", F.trunc("loaded_at", "month"))
    summaries = summarize(rows, ["load_month", *SERIES], "area_id", "value")
    table.append(summaries.withColumn("added_at", F.current_timestamp()).select(*table.schema.names))


def profile(table: AppendedTable) -> DataFrame:
    """One row per series and field, from the stored summaries alone."""
    return combine(table.current(), SERIES, "load_month", QUANTILES).withColumnRenamed("n_entities", "n_areas")


def store_profile_refresh(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Bring the summaries at ``table_path`` up to date with the store and return the profile.

    Without a path a new table is made, which takes all months at once.
    """
    table = summary_table(spark, table_path or new_folder(spark, "store_profile"))
    add_months(table, Store(spark, base_dir).observations)
    return profile(table)
