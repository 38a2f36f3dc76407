"""How good the models and their inputs are: held-out scores, realized outcomes, gaps, correlations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions import nan_to_null
from panelcast.operators import elastic_net as en
from panelcast.operators.impute import knn_impute
from panelcast.operators.profile import correlation_matrix
from panelcast.operators.sampling import train_test_split
from panelcast.plans import linear
from panelcast.plans.cleaning import TREE_FEATURES, trimmed_rows
from panelcast.plans.ingest import write_table
from panelcast.plans.panels import extended_panel, panel
from panelcast.sources.store import current_readings
from panelcast.sources.tables import Store, read_table
from panelcast.workspace import new_folder

# A Monday; weekdays are counted from it.
FIRST_MONDAY = "1970-01-05"


def extended_model_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each penalty's fit on all rows, cross-validated error and held-out scores, for the 13-feature model.

    The penalty with the smallest cross-validated error is refitted on the training rows and kept.
    """
    features, label = linear.EXTENDED_FEATURES, linear.LABEL
    rows = linear.extended_model_rows(linear.imputed_extended_panel(extended_panel(spark, base_dir)))
    rows = linear.materialize(train_test_split(rows, ["area_id"], "quarter_start", 0.3, 0))
    parts = en.collect_moments(rows, features, label, keys=["is_test"])
    if (False,) not in parts:
        return spark.createDataFrame([], EVALUATION_SCHEMA)
    train, test = parts[(False,)], parts[(True,)]
    everything = train.merge(test)
    choice, refit = linear._cv_choice(spark, linear.fold_moments(rows.where("not is_test"), features), features)
    linear.save_model(spark, refit, new_folder(spark, "extended_model"))
    out = []
    for row in choice.collect():
        fitted = en.fit_from_moments(everything, features, row["alpha"], linear.L1_RATIO).sse(everything)
        held = en.fit_from_moments(train, features, row["alpha"], linear.L1_RATIO).sse(test)
        out.append(
            (row["alpha"], en.r2_from(fitted, everything), fitted / everything.n, row["cv_mse"], row["chosen"])
            + (int(test.n), en.r2_from(held, test), held / test.n)
        )
    return spark.createDataFrame(out, EVALUATION_SCHEMA)


EVALUATION_SCHEMA = (
    "alpha double, r2 double, mse double, cv_mse double, chosen boolean, "
    "n_test bigint, test_r2 double, test_mse double"
)


def saved_model_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every submitted feature row scored by the 13-feature model after it was saved and loaded."""
    folder = new_folder(spark, "saved_model")
    rows = linear.extended_model_rows(linear.imputed_extended_panel(extended_panel(spark, base_dir)))
    fit, _ = linear.pooled_fit(rows, linear.EXTENDED_FEATURES)
    linear.save_model(spark, fit, folder)
    return score_submissions(read_table(spark, base_dir, "nowcast_inputs"), folder)


def score_submissions(submissions: DataFrame, folder: str) -> DataFrame:
    """Score rows with the model saved in ``folder``; null where a feature is missing."""
    fit = linear.load_model(submissions.sparkSession, folder)
    prediction = nan_to_null(en.predict_column(fit))
    return submissions.select("area_code", "period_label", "submitted_at", prediction.alias("prediction"))


def quarter_of_label(label: str) -> Column:
    """The first day of a quarter written such as ``2026-Q1``; null for other text."""
    year, number = F.substring(label, 1, 4).try_cast("int"), F.substring(label, 7, 1).try_cast("int")
    return F.when(F.col(label).rlike("^[0-9]{4}-Q[1-4]$"), F.make_date(year, number * 3 - 2, F.lit(1)))


def realized_growth(predictions: DataFrame, output: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``actual`` growth, from the newest readings, and ``direction_hit`` to each prediction.

    ``output`` has ``area_id``, ``obs_date``, ``value``, ``vintage`` and ``loaded_at``. A quarter's
    output is its last reading, even if that is null.
    """
    quarters = output.groupBy("area_id", F.trunc("obs_date", "quarter").alias("_quarter")).agg(
        F.max_by(nan_to_null("value"), F.struct("obs_date", "vintage", "loaded_at")).alias("_output")
    )
    asked = predictions.join(areas.select("area_code", "area_id"), "area_code", "left")
    asked = asked.withColumn("_asked", quarter_of_label("period_label"))
    for name, months in (("_new", 0), ("_old", -3)):
        side = quarters.select("area_id", F.add_months("_quarter", -months).alias("_asked"), F.col("_output").alias(name))
        asked = asked.join(side, ["area_id", "_asked"], "left")
    actual = F.pow(F.try_divide("_new", "_old"), F.lit(4)) - 1
    return asked.withColumn("actual", actual).select(
        "area_code",
        "period_label",
        "prediction",
        "actual",
        (F.signum("prediction") == F.signum("actual")).alias("direction_hit"),
    )


def nowcast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each area's new-quarter estimate beside the growth released later.

    Also writes the error measures and the share of right directions over all areas.
    """
    store, columns = Store(spark, base_dir), ["area_id", "obs_date", "value", "vintage", "loaded_at"]
    output = store.observations.where("series_code = 'gdp_real' and field = 'value'").select(*columns)
    output = output.unionByName(read_table(spark, base_dir, "output_releases").select(*columns))
    folder = new_folder(spark, "nowcast_accuracy")
    predictions = linear.extended_nowcast_workflow(spark, base_dir)
    out = write_table(realized_growth(predictions, output, store.areas), f"{folder}/areas")
    error = F.col("prediction") - F.col("actual")
    out.agg(
        F.count(error).alias("n_areas"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.avg(F.col("direction_hit").cast("int")).alias("direction_hits"),
    ).write.parquet(f"{folder}/accuracy")
    return out


def model_table_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlations among the label and features of the trimmed, imputed and extended model tables."""
    ext = linear.materialize(extended_panel(spark, base_dir))
    tree_columns = [linear.LABEL, *TREE_FEATURES]
    tables = {
        "trimmed": (trimmed_rows(ext), tree_columns),
        "imputed": (linear.linear_feature_rows(ext), [*tree_columns, "avg_hours"]),
        "extended": (
            linear.extended_model_rows(linear.imputed_extended_panel(ext)),
            [linear.LABEL, *linear.EXTENDED_FEATURES],
        ),
    }
    out = None
    for name, (rows, columns) in tables.items():
        part = correlation_matrix(rows, columns).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def imputed_growth_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth beside the imputed survey and confidence indicators of every quarter, imputed values marked."""
    own = {"_ism": F.col("ism_neworder"), "_confidence": F.col("consumer_confidence")}
    rows = knn_impute(
        panel(spark, base_dir).withColumns(own),
        ["area_id"],
        "quarter_start",
        linear.IMPUTED,
        carry=[linear.LABEL, *own],
    )
    return rows.select(
        "area_id",
        F.concat_ws("-Q", F.year("quarter_start"), F.quarter("quarter_start")).alias("quarter_label"),
        linear.LABEL,
        "ism_neworder",
        "consumer_confidence",
        (F.col("_ism").isNull() & F.col("ism_neworder").isNotNull()).alias("ism_imputed"),
        (F.col("_confidence").isNull() & F.col("consumer_confidence").isNotNull()).alias("confidence_imputed"),
    )


def series_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The runs of missing periods inside each stored series."""
    store = Store(spark, base_dir)
    return missing_runs(current_readings(store.observations, ["value"]), store.series_catalog)


def missing_runs(readings: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """One row per longest run of months, quarters or weekdays without a reading between two that have one.

    Periods are numbered, so a run shows as a step of more than one to the next period with a reading.
    """
    frequency = series_catalog.where("frequency in ('M', 'Q', 'D')").select("series_code", "frequency")
    month = F.year("obs_date") * 12 + F.month("obs_date") - 1
    day = F.date_diff("obs_date", F.lit(FIRST_MONDAY).cast("date"))
    period = (
        F.when(F.col("frequency") == "M", month)
        .when(F.col("frequency") == "Q", F.floor(month / 3))
        .when(F.pmod(day, F.lit(7)) < 5, F.floor(day / 7) * 5 + F.pmod(day, F.lit(7)))
    )
    series = ["area_id", "series_code", "field"]
    covered = readings.where("value is not null").join(frequency, "series_code").withColumn("_at", period.cast("int"))
    before = F.lag("_at").over(Window.partitionBy(*series).orderBy("_at"))
    runs = covered.where("_at is not null").withColumn("_before", before).where("_at - _before > 1")

    def first_day(at: Column) -> Column:
        months = F.when(F.col("frequency") == "Q", at * 3).otherwise(at)
        weekday = F.floor(at / 5) * 7 + F.pmod(at, F.lit(5))
        return F.when(
            F.col("frequency") == "D", F.date_add(F.lit(FIRST_MONDAY).cast("date"), weekday.cast("int"))
        ).otherwise(F.add_months(F.lit("0000-01-01").cast("date"), months))

    return runs.select(
        *series,
        first_day(F.col("_before") + 1).alias("first_missing"),
        first_day(F.col("_at") - 1).alias("last_missing"),
        (F.col("_at") - F.col("_before") - 1).alias("n_periods"),
    )
