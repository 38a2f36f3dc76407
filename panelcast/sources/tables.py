"""Typed access to the indicator store's tables.

The store is a folder of Parquet tables named after their content. Readers here
only name columns; Catalyst prunes the rest and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "observations",
    "claim_weeks",
    "indicator_files",
    "areas",
    "nowcast_inputs",
    "series_catalog",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Store:
    """The tables of one store folder, read lazily."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
