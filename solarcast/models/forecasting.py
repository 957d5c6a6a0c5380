"""Batch inference with a model table, and the outputs derived from its predictions."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarcast.columns import (
    AZIMUTH,
    CLOUD,
    CONDITION,
    DAYLIGHT,
    ELEVATION,
    FEATURES,
    POWER,
    QUARTER_HOUR_KEY,
)
from solarcast.functions.clock import hour_start, next_day, is_on_day
from solarcast.functions.energy import clip_negative, total_kwh
from solarcast.functions.metrics import mse
from solarcast.functions.nulls import all_not_null
from solarcast.functions.sun import is_sun_up, zero_at_night
from solarcast.models import lasso
from solarcast.models.history import History
from solarcast.models.recipe import ModelSpec
from solarcast.operators.days import with_features
from solarcast.operators.joins import lookup_join
from solarcast.scratch import stage

STATUS_OK = "ok"


def is_status_ok() -> Column:
    """Return whether the `status` of a row or site is `ok`, meaning that it can be forecast."""
    return F.col("status") == STATUS_OK


def validate_sites(
    non_historical_df: DataFrame, history: History, as_of: date
) -> DataFrame:
    """Return the first failed check, or `ok`, for each site that has any rows, historical or not.

    Validation for the daily run is strict. A single null timestamp, or a single null in the rows
    the run would use, fails the site, so that reports never depend on silently dropped data.
    """
    spec = history.recipe
    keys = list(history.recipe.keys)
    is_tomorrow = is_on_day(next_day(as_of))
    counts = non_historical_df.groupBy(keys).agg(
        F.count_if(is_tomorrow).alias("forecast_rows"),
        F.count_if(is_tomorrow & ~all_not_null(spec.features)).alias("unusable_rows"),
        F.count_if(F.col("ts").isNull()).alias("undated_rows"),
    )
    history_row_count = F.col("n_past") - spec.tail_rows
    status = (
        F.when(F.col("forecast_rows") == 0, "no_forecast_rows")
        .when(F.col("undated_rows") > 0, "bad_timestamp")
        .when(
            history_row_count * spec.train_pct < 100 * spec.min_train_rows,
            "short_history",
        )
        .when(
            (history_row_count != F.col("n_kept")) | (F.col("unusable_rows") > 0),
            "missing_values",
        )
        .otherwise(STATUS_OK)
    )
    return (
        counts.join(history.row_counts, keys, "full")
        .fillna(0)
        .select(
            *keys,
            F.lit(next_day(as_of)).alias("forecast_date"),
            status.alias("status"),
            "forecast_rows",
        )
    )


def with_predictions(joined_df: DataFrame, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Add `raw_w` and the night-masked `predicted_w` to rows already joined to their model."""
    raw_predictions = joined_df.withColumn("raw_w", lasso.raw_prediction(spec.features))
    return raw_predictions.withColumn("predicted_w", zero_at_night(F.col("raw_w")))


def _select_model_parameters(models: DataFrame, spec: ModelSpec) -> DataFrame:
    """Select the columns needed for inference. The query fails if the models were fitted on other features."""
    features_match = F.col("features") == F.lit(list(spec.features))
    mismatch_error = F.raise_error(
        f"the models were not fitted to {', '.join(spec.features)}"
    )
    coef = F.when(features_match, F.col("coef")).otherwise(mismatch_error)
    return models.select(*spec.keys, "intercept", "mean", "scale", coef.alias("coef"))


def predict(
    df: DataFrame, models: DataFrame, spec: ModelSpec = ModelSpec()
) -> DataFrame:
    """Add `raw_w` and `predicted_w`, dropping rows that have no model or a null feature."""
    valid_df = df.where(all_not_null(spec.features))
    joined_df = lookup_join(valid_df, _select_model_parameters(models, spec), spec.keys)
    return with_predictions(joined_df, spec).select(*df.columns, "raw_w", "predicted_w")


def predict_watts(
    complete_df: DataFrame, models: DataFrame, site_counts: DataFrame
) -> DataFrame:
    """Return `row_id`, `site_id`, `ts` and `predicted_w` for complete view rows whose site has a model.

    To keep the shuffle small, the azimuth's sine and cosine are derived after the join, and features
    are zeroed at night. `site_counts` holds the row `count` of each site.
    """
    inputs = (
        zero_at_night(F.col(name)).alias(name)
        for name in (CLOUD, CONDITION, AZIMUTH, ELEVATION, DAYLIGHT)
    )
    input_df = complete_df.select("row_id", "site_id", "ts", *inputs)
    joined_df = lookup_join(
        input_df,
        _select_model_parameters(models, ModelSpec()),
        ["site_id"],
        key_counts=site_counts,
    )
    return with_predictions(with_features(joined_df)).select(
        "row_id", "site_id", "ts", "predicted_w"
    )


def try_predict(
    df: DataFrame, models: DataFrame, spec: ModelSpec = ModelSpec()
) -> DataFrame:
    """Return every row with its predictions and a `status`: `ok`, or the reason the predictions are null."""
    status = (
        F.when(F.col("ts").isNull(), "null_ts")
        .when(F.col("intercept").isNull(), "no_model")
        .when(~all_not_null(spec.features), "missing_feature")
        .otherwise(STATUS_OK)
    )
    joined_df = lookup_join(
        df, _select_model_parameters(models, spec), spec.keys, "left"
    )
    prediction_cols = (
        F.when(is_status_ok(), F.col(name)).alias(name)
        for name in ("raw_w", "predicted_w")
    )
    predictions = with_predictions(joined_df.withColumn("status", status), spec)
    return predictions.select(*df.columns, "status", *prediction_cols)


def unpredicted(predictions: DataFrame) -> DataFrame:
    """Return the rows that `try_predict` could not predict, with the `reason`."""
    return (
        predictions.where(~is_status_ok())
        .drop("raw_w", "predicted_w")
        .withColumnRenamed("status", "reason")
    )


def replace_power_with_prediction(predictions: DataFrame) -> DataFrame:
    """Overwrite the power column with the prediction, as shown in forecast reports."""
    return predictions.withColumn(POWER, F.col("predicted_w")).drop(
        "raw_w", "predicted_w"
    )


def hourly_energy(predictions: DataFrame) -> DataFrame:
    """Aggregate one day's predictions into kWh per site and hour, with a running total."""
    cumulative_window = Window.partitionBy("site_id").orderBy("hour_ts")
    return (
        predictions.groupBy("site_id", hour_start().alias("hour_ts"))
        .agg(F.count("*").alias("n_rows"), total_kwh("predicted_w").alias("energy_kwh"))
        .withColumn("cumulative_kwh", F.sum("energy_kwh").over(cumulative_window))
    )


def predict_with_interval(
    df: DataFrame, models: DataFrame, residual_deciles: DataFrame
) -> DataFrame:
    """Run `predict` and add `lower_w` and `upper_w`, the prediction offset by the site's residual deciles."""
    bounds = {
        name: zero_at_night(clip_negative(F.col("raw_w") + F.col(residual_col)))
        for name, residual_col in (("lower_w", "low"), ("upper_w", "high"))
    }
    joined_df = lookup_join(
        predict(df, models), residual_deciles, ["site_id"], key_source=df
    )
    return joined_df.withColumns(bounds).drop("low", "high")


def predict_cloud_scenarios(
    df: DataFrame, models: DataFrame, cloud_errors: DataFrame
) -> DataFrame:
    """Predict each site's kWh with cloud cover as forecast, and shifted down and up by its `cloud_mae`.

    Shifted cloud cover is clipped to [0, 100]. The condition code is held fixed even though its errors
    correlate with those of cloud cover, so the range tends to understate the uncertainty.
    """
    cloud = F.col(CLOUD)
    cloud_mae = F.col("cloud_mae")
    cloud_index = FEATURES.index(CLOUD)
    watts_per_point = F.expr(f"coef[{cloud_index}] / scale[{cloud_index}]")

    def scenario_kwh(shifted_cloud: Column) -> Column:
        cloud_delta = F.least(clip_negative(shifted_cloud), F.lit(100.0)) - cloud
        return total_kwh(zero_at_night(F.col("raw_w") + watts_per_point * cloud_delta))

    parameters = stage(
        _select_model_parameters(models, ModelSpec()).join(cloud_errors, "site_id")
    )
    predictions = with_predictions(
        lookup_join(df.where(all_not_null(FEATURES)), parameters, ["site_id"])
    )
    return predictions.groupBy("site_id", "cloud_mae").agg(
        total_kwh("predicted_w").alias("energy_kwh"),
        scenario_kwh(cloud - cloud_mae).alias("clearer_kwh"),
        scenario_kwh(cloud + cloud_mae).alias("cloudier_kwh"),
    )


def detect_anomalies(
    past_df: DataFrame, models: DataFrame, sigmas: float = 3.0, min_watts: float = 1.0
) -> DataFrame:
    """Return daytime readings whose absolute error exceeds both `sigmas` times the site's RMSE and `min_watts`."""
    daytime_df = past_df.where(is_sun_up() & F.col(POWER).isNotNull())
    scored_df = stage(
        predict(daytime_df, models).select(
            "row_id", *QUARTER_HOUR_KEY, POWER, "predicted_w"
        )
    )
    measured = F.col(POWER)
    predicted = F.col("predicted_w")
    rmse = F.sqrt(mse(measured, predicted)).alias("site_rmse")
    site_stats = stage(
        scored_df.groupBy("site_id").agg(rmse, F.count("*").alias("count"))
    )
    threshold = F.greatest(sigmas * F.col("site_rmse"), F.lit(min_watts))
    return (
        lookup_join(scored_df, site_stats, ["site_id"], key_counts=site_stats)
        .where(F.abs(measured - predicted) > threshold)
        .select("row_id", *QUARTER_HOUR_KEY, POWER, "predicted_w", "site_rmse")
        .withColumn("direction", F.when(measured > predicted, "high").otherwise("low"))
    )
