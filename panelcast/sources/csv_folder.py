"""Read a folder of CSV files whose columns are found by each file's own header.

Files may list their columns in any order and have columns of their own. Fields in double quotes may
hold separators, quotes (doubled) and line breaks. For the sake of these, a file is read by one task,
so deliver large ones in parts: a sub-folder named like a file counts as that file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import nan_to_null, normalize_code, parse_ymd

#: The date and value columns of files that do not call them ``date_text`` and ``value``.
OWN_COLUMNS = {"claim_weeks.csv": ("week_text", "initial_claims")}
CSV_OPTIONS = {"quote": '"', "escape": '"', "multiLine": True, "recursiveFileLookup": True}


def file_name() -> Column:
    """The name of the file at ``_path``, or of the folder that holds the file's parts."""
    path = F.url_decode(F.regexp_replace("_path", r"\+", "%2B"))
    return F.regexp_extract(path, r"([^/]+?)(/part-[^/]*)?$", 1)


def read_records(spark: SparkSession, folder: str, sep: str = ",") -> DataFrame:
    """``file_name`` and ``fields``, a map of each record's texts by column name; an empty field is null.

    A file without any line has no records. Fields beyond the header's are left out.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(folder)
    top = lines.where(F.col("_metadata.file_block_start") == 0).select(
        F.col("_metadata.file_path").alias("_path"), F.monotonically_increasing_id().alias("_at"), "value"
    )
    top = top.groupBy("_path").agg(F.min_by("value", "_at").alias("_header"))
    names = F.transform(F.split("_header", F.lit(f"[{sep}]")), lambda c: F.trim(F.regexp_replace(c, '^﻿?"?|"?\\s*$', "")))
    top = top.select("_path", file_name().alias("file_name"), names.alias("_names")).checkpoint()
    width = top.agg(F.max(F.size("_names"))).first()[0] or 1
    places = [f"_c{i}" for i in range(width)]
    records = (
        spark.read.options(**CSV_OPTIONS, header=True, enforceSchema=True, sep=sep)
        .schema(", ".join(f"{c} string" for c in places))
        .csv(folder)
        .select(F.col("_metadata.file_path").alias("_path"), F.array(*places).alias("_fields"))
    )
    fields = F.map_from_arrays("_names", F.slice("_fields", F.lit(1), F.size("_names")))
    # One short row a file goes to the records; joined by a shuffle, all records of a file would land in one task.
    return records.join(F.broadcast(top), "_path").select("file_name", fields.alias("fields"))


def load_folder(
    spark: SparkSession, folder: str, own_columns: Mapping[str, tuple[str, str]] = OWN_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Typed readings ``(file_name, area_code, obs_date, value)`` and a quarantine of the other lines.

    A line with a real year-month-day date, padded or not, is a reading; repeated ones all count. Its value
    is null if it is empty, NaN or no number. Other lines are set aside with their ``fields`` and a
    ``reason``: ``no_date_column``, ``empty_date`` or ``bad_date``.
    """
    date, value = F.lit("date_text"), F.lit("value")
    for name, (own_date, own_value) in own_columns.items():
        date = F.when(F.col("file_name") == name, F.lit(own_date)).otherwise(date)
        value = F.when(F.col("file_name") == name, F.lit(own_value)).otherwise(value)
    lines = read_records(spark, folder).withColumns({"_date": F.col("fields")[date], "obs_date": parse_ymd(F.col("fields")[date])})
    reason = (
        F.when(~F.array_contains(F.map_keys("fields"), date), "no_date_column")
        .when(F.trim(F.coalesce("_date", F.lit(""))) == "", "empty_date")
        .when(F.col("obs_date").isNull(), "bad_date")
    )
    readings = lines.where(F.col("obs_date").isNotNull()).select(
        "file_name",
        normalize_code(F.col("fields")["area_code"]).alias("area_code"),
        "obs_date",
        nan_to_null(F.col("fields")[value].try_cast("double")).alias("value"),
    )
    return readings, lines.where(F.col("obs_date").isNull()).select("file_name", "fields", reason.alias("reason"))
