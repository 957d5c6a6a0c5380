"""Day-ahead forecasting jobs that supplement the daily report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from solarcast.columns import QUARTER_HOUR_KEY
from solarcast.functions.clock import is_before_day
from solarcast.models import diagnostics, evaluation, forecasting, profiles
from solarcast.models.history import History
from solarcast.models.tuning import tune
from solarcast.operators import market
from solarcast.operators.registers import with_price_area
from solarcast.operators.weather import compute_cloud_mae
from solarcast.plans import DEFAULT_AS_OF
from solarcast.plans.training import MODELS_TABLE
from solarcast.scratch import compact_partitions, stage
from solarcast.sources.inputs import Inputs
from solarcast.sources.outputs import Outputs


def apply_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Predict tomorrow's power using the `models` table that a training job saved in `output_dir`.

    Writes rows that could not be predicted to `unpredicted_rows`, with the reason for each.
    """
    outputs = Outputs(spark, output_dir)
    tomorrow_rows = Inputs(spark, data_dir).tomorrow(as_of)
    predictions = forecasting.try_predict(
        tomorrow_rows, outputs.table(MODELS_TABLE).read()
    )
    outputs.save(
        "unpredicted_rows", compact_partitions(forecasting.unpredicted(predictions))
    )
    return predictions.select(
        "row_id", *QUARTER_HOUR_KEY, "status", "raw_w", "predicted_w"
    )


def forecast_from_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Train and save new models, then use the saved table to predict each of tomorrow's rows."""
    outputs = Outputs(spark, output_dir)
    outputs.save(MODELS_TABLE, tune(History.of(Inputs(spark, data_dir).past(as_of))))
    return apply_saved_models(spark, data_dir, outputs.root, as_of)


def energy_hourly(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate tomorrow's forecast to kWh per site and hour, with a running total."""
    inputs = Inputs(spark, data_dir)
    models = tune(History.of(inputs.past(as_of)))
    return forecasting.hourly_energy(
        forecasting.predict(inputs.tomorrow(as_of), models)
    )


def prediction_intervals(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute 80% prediction intervals for tomorrow's power from each site's holdout residuals."""
    inputs = Inputs(spark, data_dir)
    history = History.of(inputs.past(as_of))
    models = tune(history)
    deciles = stage(evaluation.residual_deciles(history, models))
    intervals = forecasting.predict_with_interval(
        inputs.tomorrow(as_of), models, deciles
    )
    return intervals.select(
        "row_id", "site_id", "ts", "predicted_w", "lower_w", "upper_w"
    )


def cloud_sensitivity(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate how tomorrow's kWh changes when the cloud cover forecast is shifted by its historical MAE."""
    inputs = Inputs(spark, data_dir)
    cloud_mae = compute_cloud_mae(
        inputs.table("weather_hourly").where(is_before_day(as_of, "hour_ts"))
    )
    models = tune(History.of(inputs.past(as_of)))
    return forecasting.predict_cloud_scenarios(
        inputs.tomorrow(as_of), models, cloud_mae
    )


def area_forecast_profile(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate tomorrow's forecasts per price area and quarter-hour, and compute their market value."""
    inputs = Inputs(spark, data_dir)
    tomorrow_rows = inputs.tomorrow(as_of)
    predictions = forecasting.predict(
        tomorrow_rows, tune(History.of(inputs.past(as_of)))
    )
    sites = inputs.table("sites")
    return market.build_area_profile(
        with_price_area(predictions, sites, key_source=tomorrow_rows)
    )


def forecast_range_check(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Flag tomorrow's feature values that fall outside the range of the site's training data."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.check_feature_ranges(
        History.of(inputs.past(as_of)), inputs.tomorrow(as_of)
    )


def analog_day_forecast(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate tomorrow's kWh without a model, from the three past days with the most similar cloud cover."""
    return profiles.find_analog_days(Inputs(spark, data_dir).view(), as_of)
