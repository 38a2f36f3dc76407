"""Merged and streamed readings: reruns, rows that come late, and new checkpoints.

Observation rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from panelcast.sources.store import current_readings
from panelcast.streaming.readings import (
    READINGS_SCHEMA,
    merge_observations,
    readings_table,
    stream_current_readings,
)
from panelcast.workspace import new_folder


def _obs(spark):
    d = dt.date
    t = dt.datetime
    rows = [
        (1, 7, "s", "value", d(2020, 1, 1), d(2020, 2, 1), t(2020, 2, 1, 8), 1.0),
        (2, 7, "s", "value", d(2020, 1, 1), d(2020, 3, 1), t(2020, 3, 1, 8), 1.5),  # revision
        (3, 7, "s", "value", d(2020, 1, 1), d(2020, 2, 15), t(2021, 6, 1, 8), 9.0),  # late, older vintage
        (4, 7, "s", "value", d(2020, 4, 1), d(2020, 5, 1), t(2020, 5, 1, 8), float("nan")),
        (5, 7, "s", "value", d(2020, 4, 1), d(2020, 5, 1), t(2020, 5, 2, 8), None),  # repeat, later load
        (6, 8, "s", "value", d(2020, 4, 1), d(2020, 5, 1), t(2020, 5, 1, 9), 3.0),
        (7, 8, "s", "value", d(2020, 7, 1), d(2020, 8, 1), t(2020, 8, 1, 9), 4.0),
    ]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def _rows(df):
    return sorted(tuple(None if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def test_merge_equals_latest_and_a_rerun_writes_nothing(spark):
    obs, path = _obs(spark), new_folder(spark, "test_merge")
    want = _rows(current_readings(obs))
    assert _rows(merge_observations(readings_table(spark, path), obs)) == want
    files = readings_table(spark, path).rows().inputFiles()
    assert _rows(merge_observations(readings_table(spark, path), obs)) == want
    assert readings_table(spark, path).rows().inputFiles() == files


def test_a_row_added_to_a_merged_day_is_kept(spark):
    obs, table = _obs(spark), readings_table(spark, new_folder(spark, "test_same_day"))
    merge_observations(table, obs.where("obs_id <> 6"))
    assert table.rows().count() == 6
    assert _rows(merge_observations(table, obs)) == _rows(current_readings(obs))
    assert table.rows().count() == 7


def test_late_older_vintage_never_overwrites(spark):
    obs, table = _obs(spark), readings_table(spark, new_folder(spark, "test_late"))
    for i in (2, 1, 3, 5, 4):
        out = merge_observations(table, obs.where(F.col("obs_id") == i))
    assert {r["obs_id"]: r["value"] for r in out.collect()} == {2: 1.5, 5: None}


def test_a_new_checkpoint_loses_and_repeats_nothing(spark):
    obs, root = _obs(spark), new_folder(spark, "test_stream")
    table = readings_table(spark, f"{root}/table")
    for part, rows in (("a", obs.where("obs_id < 4")), ("b", obs.where("obs_id > 2"))):
        rows.write.parquet(f"{root}/{part}")
        stream = spark.readStream.schema(READINGS_SCHEMA).parquet(f"{root}/{part}")
        stream_current_readings(stream, table, f"{root}/checkpoint-{part}").awaitTermination()
    assert _rows(table.current()) == _rows(current_readings(obs))


def test_a_merge_writes_rows_of_many_months_as_they_lie(spark):
    """The load times span sixteen months; the rows lie in one partition and go into one file."""
    table = readings_table(spark, new_folder(spark, "test_files"))
    merge_observations(table, _obs(spark).coalesce(1))
    assert len(table.rows().inputFiles()) == 1
    assert table.rows().count() == 7


def test_current_readings_carry_the_release_order_once(spark):
    """No aggregation buffers that hold each row beside its order."""
    plan = current_readings(_obs(spark))._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "WindowGroupLimit" in plan


def test_current_readings_are_sorted_by_number_first(spark):
    """Rows of one area are told apart by a hash of their key, not by comparing its text."""
    plan = current_readings(_obs(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Sort [_hash#" in plan
