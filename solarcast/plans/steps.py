"""Individual steps of the daily pipeline, run over the full input for debugging and tracing results."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarcast.columns import (
    AZIMUTH,
    AZIMUTH_COS,
    AZIMUTH_SIN,
    ELEVATION,
    FEATURES,
    POWER,
    TIME_ORDER,
)
from solarcast.functions import clock, energy, metrics, text
from solarcast.models import evaluation, fitting, forecasting, lasso, tuning
from solarcast.models.history import History
from solarcast.operators import days, dumps
from solarcast.operators.ranking import with_position
from solarcast.plans import DEFAULT_AS_OF
from solarcast.plans.accuracy import load_forecast_actual_pairs
from solarcast.sources.inputs import Inputs
from solarcast.sources.reports import ACTUALS_KIND, FORECAST_KIND, REPORT_KEY

ROW_KEY = ("row_id", "site_id")


# Reading and filtering


def scan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the view with its declared schema."""
    return Inputs(spark, data_dir).view()


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per site."""
    return (
        Inputs(spark, data_dir)
        .view()
        .groupBy("site_id")
        .agg(F.count("*").alias("n_rows"))
    )


def select_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feature and target columns."""
    return days.with_features(Inputs(spark, data_dir).view()).select(
        *ROW_KEY, "ts", *FEATURES, POWER
    )


def select_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every day's rows to the report format."""
    return days.to_report_rows(days.with_features(Inputs(spark, data_dir).view()))


def filter_day(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Filter to rows on the as-of date."""
    return Inputs(spark, data_dir).view(as_of, clock.next_day(as_of))


def filter_history(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Filter to rows before the as-of date."""
    return Inputs(spark, data_dir).view(before=as_of)


def filter_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to rows within reporting hours."""
    return Inputs(spark, data_dir).view().where(clock.in_report_hours())


def prepare_forecast_day(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Load tomorrow's rows and derive their features."""
    return Inputs(spark, data_dir).tomorrow(as_of)


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers per site in time order, with null timestamps last."""
    rows = Inputs(spark, data_dir).view().select(*ROW_KEY, "ts")
    sort_order = [F.asc_nulls_last(name) for name in TIME_ORDER]
    return with_position(rows, ["site_id"], sort_order).select(
        *ROW_KEY, "ts", "position"
    )


def drop_tail(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each site's historical rows, excluding the last 96."""
    feature_table = fitting.build_feature_table(Inputs(spark, data_dir).past(as_of))
    return feature_table.where("NOT in_tail").select(*ROW_KEY, "ts", "position")


# Derived columns


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp at the start of each dump line, returning null if it is malformed."""
    lines = dumps.with_fields(Inputs(spark, data_dir).table("dump_lines"))
    return lines.select(
        "line_id", "site_id", text.parse_timestamp(dumps.field_text("ts")).alias("ts")
    )


def relative_dates(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count rows per site and day, labeling each day with its offset from the as-of date."""
    day = clock.day_of()
    days_ahead = F.datediff(day, F.lit(as_of))
    label = (
        F.when(days_ahead == -1, "yesterday")
        .when(days_ahead == 0, "today")
        .when(days_ahead == 1, "tomorrow")
    )
    date_columns = {
        "day": day,
        "day_text": day.cast("string"),
        "days_ahead": days_ahead,
        "label": label,
    }
    dated_rows = (
        Inputs(spark, data_dir).view().where("ts IS NOT NULL").withColumns(date_columns)
    )
    return dated_rows.groupBy("site_id", *date_columns).agg(
        F.count("*").alias("n_rows")
    )


def encode_azimuth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the azimuth as its sine and cosine."""
    return days.with_features(Inputs(spark, data_dir).view()).select(
        *ROW_KEY, AZIMUTH, AZIMUTH_SIN, AZIMUTH_COS
    )


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the features and target to double, the type used for model fitting."""
    double_columns = {name: F.col(name).cast("double") for name in (*FEATURES, POWER)}
    return select_model_columns(spark, data_dir).withColumns(double_columns)


def clip_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip negative power values to 0."""
    return (
        Inputs(spark, data_dir)
        .view()
        .select(*ROW_KEY, POWER, energy.clip_negative(POWER).alias("clipped_w"))
    )


def power_to_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each row's mean power in watts to energy in kWh."""
    return (
        Inputs(spark, data_dir)
        .view()
        .select(*ROW_KEY, POWER, energy.kwh(POWER).alias("energy_kwh"))
    )


def report_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names of the forecast and actuals reports that have input rows."""

    def build_report_names(kind: str, rows: DataFrame) -> DataFrame:
        name = text.report_name(kind, F.col("report_date"))
        return rows.select(*REPORT_KEY).distinct().withColumn("report_name", name)

    forecast_reports = build_report_names(
        FORECAST_KIND, Inputs(spark, data_dir).table("issued_forecasts")
    )
    return forecast_reports.union(
        build_report_names(ACTUALS_KIND, select_report_columns(spark, data_dir))
    )


# Training and prediction


def standardize(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each feature's mean and scale from each site's training rows."""
    scaling = fitting.compute_feature_scaling(
        History.of(Inputs(spark, data_dir).past(as_of))
    )
    labeled_scaling = scaling.withColumn("feature", F.lit(list(FEATURES)))
    return labeled_scaling.select(
        "site_id", F.inline(F.arrays_zip("feature", "mean", "scale"))
    )


def fit_scaled_lasso(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Fit feature scaling and Lasso together with a fixed alpha, returning one model row per site."""
    return fitting.fit_fixed_alpha(History.of(Inputs(spark, data_dir).past(as_of)))


def _tune_models(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return tuning.tune(History.of(Inputs(spark, data_dir).past(as_of)))


def coefficients(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List the tuned models' coefficients, both standardized and in watts per feature unit."""
    coefficient_rows = lasso.explode_coefficients(_tune_models(spark, data_dir, as_of))
    return coefficient_rows.selectExpr(
        "site_id", "position", "feature", "coef", "coef / scale AS watts_per_unit"
    )


def best_alpha(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each site's best alpha and its cross-validated MAE."""
    return _tune_models(spark, data_dir, as_of).select("site_id", "alpha", "cv_mae")


def _predict_tomorrow(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return forecasting.predict(
        prepare_forecast_day(spark, data_dir, as_of),
        _tune_models(spark, data_dir, as_of),
    )


def predict(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Apply the tuned models to tomorrow's rows, without the night mask."""
    return _predict_tomorrow(spark, data_dir, as_of).select(*ROW_KEY, "ts", "raw_w")


def night_mask(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return tomorrow's predictions before and after applying the night mask."""
    return _predict_tomorrow(spark, data_dir, as_of).select(
        *ROW_KEY, ELEVATION, "raw_w", "predicted_w"
    )


def attach_prediction(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Replace tomorrow's stored power with the masked prediction."""
    return forecasting.replace_power_with_prediction(
        _predict_tomorrow(spark, data_dir, as_of)
    )


def forecast_day(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast tomorrow's rows with the tuned models, without publishing the result."""
    return attach_prediction(spark, data_dir, as_of)


# Evaluation


def _tune_and_evaluate(
    spark: SparkSession, data_dir: str, as_of: date
) -> tuple[DataFrame, DataFrame]:
    history = History.of(Inputs(spark, data_dir).past(as_of))
    models = tuning.tune(history)
    return models, evaluation.evaluate(history, models)


def evaluate(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Evaluate the tuned models on both holdout splits."""
    return _tune_and_evaluate(spark, data_dir, as_of)[1]


def format_numbers(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Format the tuned models' metrics and coefficients as human-readable text."""
    return evaluation.format_model_summary(*_tune_and_evaluate(spark, data_dir, as_of))


def _score_published_forecasts(
    spark: SparkSession,
    data_dir: str,
    as_of: date,
    metric: Callable[[Column, Column], Column],
) -> DataFrame:
    pairs = load_forecast_actual_pairs(Inputs(spark, data_dir), as_of)
    score = metric(F.col(POWER), F.col("issued_w")).alias(metric.__name__)
    return pairs.groupBy("site_id").agg(F.count("*").alias("n_pairs"), score)


def metric_mae(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the mean absolute error of all published forecasts, per site."""
    return _score_published_forecasts(spark, data_dir, as_of, metrics.mae)


def metric_mse(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the mean squared error of all published forecasts, per site."""
    return _score_published_forecasts(spark, data_dir, as_of, metrics.mse)


def metric_r2(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the R-squared of all published forecasts, per site."""
    return _score_published_forecasts(spark, data_dir, as_of, metrics.r2)
