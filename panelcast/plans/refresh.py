"""Incremental maintenance of the current readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans.ingest import OBSERVATIONS_LATEST_SQL
from panelcast.sources.tables import Store
from panelcast.streaming.readings import merge_observations, readings_table
from panelcast.workspace import new_folder


def observations_merge(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Current readings after merging the store's observations into the table at ``table_path``.

    Only observations that the table lacks are written. Without a path a new table is made.
    """
    table = readings_table(spark, table_path or new_folder(spark, "observations_merge"))
    return merge_observations(table, Store(spark, base_dir).observations)


# Whatever the batch cut, the merged table is the latest release of every key.
OBSERVATIONS_MERGE_SQL = OBSERVATIONS_LATEST_SQL
