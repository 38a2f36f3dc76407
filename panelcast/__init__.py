"""panelcast: quarterly indicator panels and nowcasts on Spark.

The package turns a store of economic time series (many areas, many series,
revisions and repeated deliveries) into a quarterly panel, profiles and cleans
that panel, and fits, tunes and scores penalized linear models and boosted trees
that estimate real output growth for a new quarter.

Layout:

* ``functions``  -- column expressions (date parsing, NaN handling, labels).
* ``sources``    -- readers for the store and the raw files, and the delimited sink.
* ``operators``  -- reusable DataFrame -> DataFrame steps (resampling, windows,
  profiling, cleaning, imputation, sampling, metrics, models).
* ``plans``      -- the named jobs: each takes ``(spark, base_dir)`` and returns
  a DataFrame.
* ``streaming``  -- Structured Streaming and batch-upsert jobs that keep current
  readings, quarterly claims and the stored panel up to date.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
