"""Current readings kept up to date as observation batches and streams arrive.

Of the rows of a key (area, series, field, period) the one with the greatest vintage,
then load time, then id counts, whatever the order they arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelcast.sources.store import OBSERVATION_COLUMNS, current_readings
from panelcast.streaming.appended import AppendedTable

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("area_id", T.LongType()),
        T.StructField("series_code", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("vintage", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def readings_table(spark: SparkSession, path: str) -> AppendedTable:
    """The readings delivered to ``path``."""
    return AppendedTable(spark, path, READINGS_SCHEMA, current_readings)


def merge_observations(table: AppendedTable, observations: DataFrame) -> DataFrame:
    """Add the observations that ``table`` does not hold yet; returns the current readings.

    Rows are told by ``obs_id`` within the days of loading that ``observations`` spans, so a row
    that arrives late on a day already merged is added, and a second run adds nothing. Into an
    empty table the rows go as they are, without a shuffle.
    """
    new = observations.select(*[F.col(f.name).cast(f.dataType) for f in READINGS_SCHEMA.fields])
    held = table.rows()
    if not held.isEmpty():
        first, last = new.agg(F.to_date(F.min("loaded_at")), F.to_date(F.max("loaded_at"))).first()
        spanned = (F.col("loaded_at") >= F.lit(first)) & (F.col("loaded_at") < F.date_add(F.lit(last), 1))
        new = new.join(held.where(spanned).select("obs_id"), "obs_id", "left_anti").select(*new.columns)
    if not new.isEmpty():
        table.append(new)
    return table.current()


def stream_current_readings(
    stream: DataFrame, table: AppendedTable, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start a query that adds every row of ``stream`` to ``table``."""
    return table.follow(stream.select(*OBSERVATION_COLUMNS), checkpoint, "append", available_now)
