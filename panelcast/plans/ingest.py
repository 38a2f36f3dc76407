"""Jobs over the store and the raw files: current readings, typed ingest and checks.

Every job takes the session and the folder holding the store's tables and
returns a DataFrame. Jobs that produce a table (typed readings, quarantines)
write it below the session's checkpoint folder and return what was written,
read back, so later steps start from stored data rather than a long lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.series import collapse_last
from panelcast.sources import claims as claims_source
from panelcast.sources.indicator_files import parse_lines
from panelcast.sources.nowcast_inputs import latest_submissions
from panelcast.sources.store import current_readings, series_fields, series_wide
from panelcast.sources.tables import Store
from panelcast.workspace import new_folder


def write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def observations_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current reading per (area_id, series_code, field, obs_date)."""
    return current_readings(Store(spark, base_dir).observations)


def series_scan(spark: SparkSession, base_dir: str, series_code: str = "ism_new_orders") -> DataFrame:
    """One stored series for all areas, one column per catalog field, from current readings."""
    store = Store(spark, base_dir)
    fields = series_fields(store.series_catalog, series_code)
    rows = store.observations.where(
        (F.col("series_code") == series_code) & F.col("field").isin(*fields)
    )
    return series_wide(current_readings(rows), series_code, fields)


def resample_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every series the catalog collapses by ``last``: last non-null reading per quarter."""
    store = Store(spark, base_dir)
    last_series = store.series_catalog.where(F.col("collapse") == "last").select("series_code")
    rows = store.observations.join(last_series, "series_code", "left_semi")
    readings = current_readings(rows, columns=("area_id", "series_code", "field", "obs_date", "value"))
    return collapse_last(readings, ["area_id", "series_code", "field"]).select(
        "area_id", "series_code", "field", "quarter_end", "last_obs_date", "value"
    )


def claims_quarterly_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean weekly claims per normalized area code and quarter."""
    return claims_source.quarterly_mean(Store(spark, base_dir).claim_weeks)


def claims_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed weekly claims per area; failing lines are written to a quarantine table."""
    store = Store(spark, base_dir)
    weekly, quarantine = claims_source.validate_weeks(store.claim_weeks, store.areas)
    out = new_folder(spark, "claims_ingest")
    write_table(quarantine, f"{out}/quarantine")
    return write_table(
        weekly.select("area_code", "week_end", "initial_claims", "quarter_start"), f"{out}/weekly"
    )


def indicator_files_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings of the four indicator files; bad lines go to a quarantine table."""
    store = Store(spark, base_dir)
    readings, quarantine = parse_lines(store.indicator_files, store.series_catalog)
    out = new_folder(spark, "indicator_files_ingest")
    write_table(quarantine, f"{out}/quarantine")
    return write_table(readings, f"{out}/readings")


def nowcast_inputs_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each known area's latest submission for the new quarter, with its missing-feature count."""
    store = Store(spark, base_dir)
    latest, quarantine = latest_submissions(store.nowcast_inputs, store.areas)
    out = new_folder(spark, "nowcast_inputs_latest")
    write_table(quarantine, f"{out}/quarantine")
    return latest


def flag_catalog_breaks(observations: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """Observation rows that break the catalog, with the first failing rule as ``reason``.

    Rules in order: ``unknown_series``; ``unknown_field`` (exact match against
    the series' fields); ``off_calendar`` (M: not the 1st of a month; Q: not a
    quarter's first day; D: a Saturday or Sunday); ``vintage_before_period``.
    """
    catalog = series_catalog.select(F.col("series_code").alias("_code"), "fields", "frequency")
    joined = observations.join(catalog, observations["series_code"] == catalog["_code"], "left")
    d = F.col("obs_date")
    off_calendar = (
        ((F.col("frequency") == "M") & (F.dayofmonth(d) != 1))
        | ((F.col("frequency") == "Q") & (d != F.trunc(d, "quarter")))
        | ((F.col("frequency") == "D") & F.dayofweek(d).isin(1, 7))
    )
    reason = (
        F.when(F.col("_code").isNull(), F.lit("unknown_series"))
        .when(~F.array_contains(F.col("fields"), F.col("field")), F.lit("unknown_field"))
        .when(off_calendar, F.lit("off_calendar"))
        .when(F.col("vintage") < d, F.lit("vintage_before_period"))
    )
    flagged = joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return flagged.select("obs_id", "area_id", "series_code", "obs_date", "reason")


def catalog_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation rows that break the series catalog, written to a quarantine table."""
    store = Store(spark, base_dir)
    flagged = flag_catalog_breaks(store.observations, store.series_catalog)
    return write_table(flagged, f"{new_folder(spark, 'catalog_check')}/quarantine")


def coverage(observations: DataFrame) -> DataFrame:
    """Per (area_id, series_code, field): span, readings, nulls, revisions and repeats.

    Three stacked aggregations, each combined map-side before its shuffle:
    (key, obs_date, vintage, value) groups count repeated deliveries; (key,
    obs_date) groups give the current value and whether it was revised; the
    (key) level sums them up.
    """
    series_key = ["area_id", "series_code", "field"]
    nan_flag = F.isnan(F.col("value"))
    rows = observations.select(
        *series_key,
        "obs_date",
        "vintage",
        "loaded_at",
        "obs_id",
        F.when(~nan_flag, F.col("value")).alias("value"),
        F.coalesce(nan_flag, F.lit(False)).alias("is_nan"),
    )
    triples = rows.groupBy(*series_key, "obs_date", "vintage", "value", "is_nan").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("loaded_at", "obs_id")).alias("_last"),
    )
    per_date = triples.groupBy(*series_key, "obs_date").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_triples"),
        (F.min("vintage") < F.max("vintage")).alias("revised"),
        F.max_by(
            F.col("value"),
            F.struct("vintage", "_last.loaded_at", "_last.obs_id"),
        ).alias("current_value"),
    )
    return per_date.groupBy(*series_key).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_dates"),
        F.count_if(F.col("current_value").isNull()).alias("n_null"),
        F.count_if("revised").alias("n_revised"),
        (F.sum("n_rows") - F.sum("n_triples")).alias("n_repeated"),
    )


def indicator_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store coverage per area, series and field."""
    return coverage(Store(spark, base_dir).observations)


def distinct_estimates(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct areas and dates per series (HyperLogLog++)."""
    return observations.groupBy("series_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.greatest(F.approx_count_distinct("area_id", rsd), F.lit(1)).cast("bigint").alias("n_areas"),
        F.greatest(F.approx_count_distinct("obs_date", rsd), F.lit(1)).cast("bigint").alias("n_dates"),
    )


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct areas and dates per stored series, for capacity checks."""
    return distinct_estimates(Store(spark, base_dir).observations)


# Current readings: the latest release per reading key, NaN as NULL.
OBSERVATIONS_LATEST_SQL = """
SELECT obs_id, area_id, series_code, field, obs_date, vintage, loaded_at,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY area_id, series_code, field, obs_date
      ORDER BY vintage DESC, loaded_at DESC, obs_id DESC) AS rn
  FROM observations)
WHERE rn = 1
"""

# The purchasing survey as one column per field.
SERIES_SCAN_SQL = f"""
WITH r AS ({OBSERVATIONS_LATEST_SQL})
SELECT area_id, obs_date,
       max(value) FILTER (WHERE field = 'pct_better') AS pct_better,
       max(value) FILTER (WHERE field = 'pct_same') AS pct_same,
       max(value) FILTER (WHERE field = 'pct_worse') AS pct_worse,
       max(value) FILTER (WHERE field = 'net') AS net,
       max(value) FILTER (WHERE field = 'index') AS "index"
FROM r
WHERE series_code = 'ism_new_orders'
  AND field IN ('pct_better', 'pct_same', 'pct_worse', 'net', 'index')
GROUP BY area_id, obs_date
"""

# Last non-null reading of each quarter for the series collapsed by 'last'.
RESAMPLE_LAST_SQL = f"""
WITH r AS ({OBSERVATIONS_LATEST_SQL}),
q AS (
  SELECT r.area_id, r.series_code, r.field, r.obs_date, r.value,
         CAST(date_trunc('quarter', r.obs_date) AS DATE) AS qs
  FROM r JOIN series_catalog c ON c.series_code = r.series_code AND c.collapse = 'last'
  WHERE r.value IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area_id, series_code, field, qs ORDER BY obs_date DESC) AS rn
  FROM q)
SELECT area_id, series_code, field,
       CAST(last_day(qs + INTERVAL 2 MONTH) AS DATE) AS quarter_end,
       obs_date AS last_obs_date, value
FROM ranked WHERE rn = 1
"""

# Normalized claim lines, each distinct line once.
_CLAIM_LINES_SQL = """
SELECT DISTINCT upper(regexp_replace(area_code, '^\\s+|\\s+$', '', 'g')) AS area_code,
       week_text, initial_claims, quarter_text, quarter_start_text, footnote
FROM claim_weeks
"""

CLAIMS_QUARTERLY_MEAN_SQL = f"""
SELECT area_code, CAST(try_strptime(quarter_start_text, '%Y-%m-%d') AS DATE) AS quarter_start,
       avg(CASE WHEN isnan(initial_claims) THEN NULL ELSE initial_claims END) AS weekly_claims
FROM ({_CLAIM_LINES_SQL})
WHERE try_strptime(quarter_start_text, '%Y-%m-%d') IS NOT NULL
GROUP BY ALL
HAVING avg(CASE WHEN isnan(initial_claims) THEN NULL ELSE initial_claims END) IS NOT NULL
"""

CLAIMS_INGEST_SQL = """
WITH l AS (
  SELECT upper(regexp_replace(area_code, '^\\s+|\\s+$', '', 'g')) AS area_code,
         CAST(try_strptime(week_text, '%Y-%m-%d') AS DATE) AS week_end,
         CASE WHEN isnan(initial_claims) THEN NULL ELSE initial_claims END AS initial_claims
  FROM claim_weeks)
SELECT l.area_code, week_end, max(initial_claims) AS initial_claims,
       CAST(date_trunc('quarter', week_end) AS DATE) AS quarter_start
FROM l JOIN areas a ON a.area_code = l.area_code
WHERE week_end IS NOT NULL
GROUP BY ALL
"""

INDICATOR_FILES_INGEST_SQL = """
WITH l AS (
  SELECT c.series_code, upper(regexp_replace(f.area_code, '^\\s+|\\s+$', '', 'g')) AS area_code,
         CAST(try_strptime(f.date_text, '%Y-%m-%d') AS DATE) AS obs_date,
         CASE WHEN isnan(f.value) THEN NULL ELSE f.value END AS value, f.line_no
  FROM indicator_files f JOIN series_catalog c ON c.source_file = f.file_name),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_code, area_code, obs_date ORDER BY line_no DESC) AS rn
  FROM l WHERE obs_date IS NOT NULL)
SELECT series_code, area_code, obs_date, value, line_no FROM ranked WHERE rn = 1
"""

CATALOG_CHECK_SQL = """
WITH j AS (
  SELECT o.obs_id, o.area_id, o.series_code, o.obs_date, o.field, o.vintage,
         c.series_code AS known, c.fields, c.frequency
  FROM observations o LEFT JOIN series_catalog c ON c.series_code = o.series_code),
r AS (
  SELECT obs_id, area_id, series_code, obs_date,
         CASE WHEN known IS NULL THEN 'unknown_series'
              WHEN NOT list_contains(fields, field) THEN 'unknown_field'
              WHEN (frequency = 'M' AND day(obs_date) <> 1)
                OR (frequency = 'Q' AND obs_date <> CAST(date_trunc('quarter', obs_date) AS DATE))
                OR (frequency = 'D' AND isodow(obs_date) IN (6, 7)) THEN 'off_calendar'
              WHEN vintage < obs_date THEN 'vintage_before_period' END AS reason
  FROM j)
SELECT * FROM r WHERE reason IS NOT NULL
"""

INDICATOR_COVERAGE_SQL = """
WITH o AS (
  SELECT *, isnan(value) AS is_nan FROM observations),
cur AS (
  SELECT area_id, series_code, field, obs_date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY area_id, series_code, field, obs_date
                                 ORDER BY vintage DESC, loaded_at DESC, obs_id DESC) AS rn
    FROM o) WHERE rn = 1),
per_key AS (
  SELECT area_id, series_code, field, count(*) AS n_rows, min(obs_date) AS first_date,
         max(obs_date) AS last_date
  FROM o GROUP BY ALL),
cur_key AS (
  SELECT area_id, series_code, field, count(DISTINCT obs_date) AS n_dates,
         count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS n_null
  FROM cur GROUP BY ALL),
rev AS (
  SELECT area_id, series_code, field, count(*) FILTER (WHERE nv > 1) AS n_revised
  FROM (SELECT area_id, series_code, field, obs_date, count(DISTINCT vintage) AS nv
        FROM o GROUP BY ALL) GROUP BY ALL),
trip AS (
  SELECT area_id, series_code, field, count(*) AS n_triples
  FROM (SELECT DISTINCT area_id, series_code, field, obs_date, vintage,
               CASE WHEN is_nan THEN NULL ELSE value END AS v, coalesce(is_nan, false) AS is_nan
        FROM o) GROUP BY ALL)
SELECT p.area_id, p.series_code, p.field, p.n_rows, p.first_date, p.last_date,
       c.n_dates, c.n_null, r.n_revised, p.n_rows - t.n_triples AS n_repeated
FROM per_key p
JOIN cur_key c USING (area_id, series_code, field)
JOIN rev r USING (area_id, series_code, field)
JOIN trip t USING (area_id, series_code, field)
"""
