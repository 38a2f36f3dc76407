"""Delimited files, and the operators that work by key, on small tables."""

from __future__ import annotations

import datetime as dt

from panelcast.operators.clean import drop_by_key
from panelcast.operators.sampling import shuffled_folds
from panelcast.operators.series import group_mean
from panelcast.sources.delimited import read_delimited, write_delimited


def test_exported_table_reads_back(spark, tmp_path):
    schema = "area string, day date, value double"
    rows = [("a,b", dt.date(2020, 1, 2), 1.5), (None, None, None), ('say "x"', dt.date(1999, 12, 31), -2.0)]
    write_delimited(spark.createDataFrame(rows, schema), str(tmp_path / "out"))
    assert {tuple(r) for r in read_delimited(spark, str(tmp_path / "out"), schema).collect()} == set(rows)


def test_operators_by_key(spark):
    df = spark.createDataFrame([(1, "x", 1.0), (2, "x", 3.0), (3, None, 5.0)], "id int, g string, v double")
    assert [r["m"] for r in df.select("id", group_mean("v", [], "g").alias("m")).orderBy("id").collect()] == [2.0, 2.0, None]
    assert [r["id"] for r in drop_by_key(df, df.where("v > 2"), ["id"]).collect()] == [1]
    many = spark.range(1000)
    folds = {r["id"]: r["fold"] for r in shuffled_folds(many, ["id"], 5, seed=3).collect()}
    assert set(folds.values()) == set(range(5))
    assert folds == {r["id"]: r["fold"] for r in shuffled_folds(many.repartition(7), ["id"], 5, seed=3).collect()}
