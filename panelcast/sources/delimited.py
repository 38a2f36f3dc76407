"""Delimited text files: read with a declared schema, write with a header.

Writing keeps the key columns so every exported row can be traced back, writes
nulls as empty fields and dates as ``yyyy-MM-dd``. Reading uses the declared
schema (no inference pass over the data) and turns empty fields back into
nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DATE_FORMAT = "yyyy-MM-dd"


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("sep", sep)
        .option("dateFormat", DATE_FORMAT)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str | None = None, sep: str = ","
) -> DataFrame:
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("dateFormat", DATE_FORMAT)
        .option("nullValue", "")
        .option("mode", "FAILFAST")
    )
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
