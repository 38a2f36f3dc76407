"""Current readings from the observation store.

The store keeps every delivery of every reading: revisions arrive with a later
``vintage``, and some deliveries are repeated with a new ``obs_id`` and a later
``loaded_at``. The current reading of a key is the row with the greatest
``(vintage, loaded_at, obs_id)``; it wins even when its value is missing, so a
later release without a number replaces an earlier number.

The choice is the first row of a ranking window. Spark keeps only the first row
of each key in every input partition before the shuffle, so a key whose copies
make up a large share of the table still sends one row per input partition. An
aggregation of the same rows would carry the release order twice, beside the row
and inside it, and takes longer to sort. A hash of the key leads the sort: Spark
compares the first sort column as a plain number, and two different readings
rarely share their hash, so the key's text is hardly ever compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import nan_to_null

READING_KEY = ("area_id", "series_code", "field", "obs_date")
RELEASE_ORDER = ("vintage", "loaded_at", "obs_id")
OBSERVATION_COLUMNS = (
    "obs_id",
    "area_id",
    "series_code",
    "field",
    "obs_date",
    "vintage",
    "loaded_at",
    "value",
)


def first_in_order(
    observations: DataFrame, order: Sequence[Column], columns: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """The first row of each key in ``order``, NaN values turned into NULL."""
    needed = dict.fromkeys([*key, *RELEASE_ORDER, *columns])
    rank = F.row_number().over(Window.partitionBy("_hash", *key).orderBy(*order))
    hashed = observations.select(*needed, F.xxhash64(*key).alias("_hash"))
    out = hashed.withColumn("_rank", rank).where("_rank = 1")
    return out.select(*[nan_to_null(c).alias(c) if c == "value" else c for c in columns])


def current_readings(
    observations: DataFrame,
    columns: Sequence[str] = OBSERVATION_COLUMNS,
    key: Sequence[str] = READING_KEY,
) -> DataFrame:
    """One row per reading key: the latest release, NaN turned into NULL.

    ``columns`` limits what is carried through the shuffle; the key columns are
    always kept.
    """
    kept = [*columns, *[c for c in key if c not in columns]]
    return first_in_order(observations, [F.desc(c) for c in RELEASE_ORDER], kept, key)


def first_releases(
    observations: DataFrame,
    columns: Sequence[str] = OBSERVATION_COLUMNS,
    key: Sequence[str] = READING_KEY,
) -> DataFrame:
    """One row per reading key: its first release, the smallest ``(vintage, loaded_at, obs_id)``.

    The store as it looked when each reading first appeared; comparing it with
    :func:`current_readings` shows what revisions changed. NaN becomes NULL.
    """
    return first_in_order(observations, [F.asc(c) for c in RELEASE_ORDER], columns, key)


def series_fields(series_catalog: DataFrame, series_code: str) -> list[str]:
    """The catalog's field list of one series, in catalog order.

    The catalog holds one row per series, so this reads one small row.
    """
    rows = series_catalog.where(F.col("series_code") == series_code).select("fields").collect()
    if not rows:
        raise ValueError(f"series {series_code!r} is not in the catalog")
    return list(rows[0]["fields"])


def series_wide(readings: DataFrame, series_code: str, fields: Sequence[str]) -> DataFrame:
    """One row per (area_id, obs_date) of a series, one double column per field.

    ``readings`` are current readings. Fields not listed are ignored; a date
    appears when any listed field has a reading there, null or not.
    """
    rows = readings.where((F.col("series_code") == series_code) & F.col("field").isin(*fields))
    return (
        rows.groupBy("area_id", "obs_date")
        .pivot("field", list(fields))
        .agg(F.first("value"))
        .select("area_id", "obs_date", *[F.col(f).cast("double").alias(f) for f in fields])
    )
