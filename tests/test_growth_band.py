"""The growth band is computed beside the rows, in one reading of the store."""

from __future__ import annotations

import re

from panelcast.operators.clean import in_band, with_band
from panelcast.plans.cleaning import trim_outliers


def test_trimming_reads_the_observations_once(spark, sf0001):
    plan = trim_outliers(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert len(re.findall(r"FileScan parquet.*observations\.parquet", plan)) == 1


def test_band_per_key_ignores_nulls(spark):
    rows = [("a", float(x)) for x in range(21)] + [("a", None), ("b", None), ("c", 5.0)]
    banded = with_band(spark.createDataFrame(rows, "k string, x double"), "x", ["k"])
    bounds = {r["k"]: (r["lo"], r["hi"]) for r in banded.collect()}
    assert bounds == {"a": (1.0, 19.0), "b": (None, None), "c": (5.0, 5.0)}
    assert banded.where(in_band("x")).count() == 20
