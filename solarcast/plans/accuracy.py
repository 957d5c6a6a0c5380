"""Jobs that evaluate published forecasts against actuals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarcast.functions.clock import day_of
from solarcast.operators import accuracy
from solarcast.operators.registers import with_price_area
from solarcast.plans import DEFAULT_AS_OF
from solarcast.sources.inputs import Inputs


def load_forecast_actual_pairs(
    inputs: Inputs, as_of: date, with_naive: bool = False
) -> DataFrame:
    """Load published forecasts joined to their actuals.

    History before the first forecast is not read, except for the lag the naive baseline needs.
    """
    forecasts = inputs.table("issued_forecasts")
    first_day = forecasts.select(day_of(F.min("ts"))).first()[0] or as_of
    view = inputs.view(
        first_day - timedelta(days=accuracy.NAIVE_LAG_DAYS if with_naive else 0), as_of
    )
    return accuracy.forecast_pairs(forecasts, view, as_of, with_naive)


def _load_area_pairs(inputs: Inputs, as_of: date) -> DataFrame:
    pairs = load_forecast_actual_pairs(inputs, as_of)
    return with_price_area(
        pairs, inputs.table("sites"), key_source=inputs.table("issued_forecasts")
    )


def forecast_vs_actual(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute accuracy metrics for the published forecasts per site and day."""
    return accuracy.compute_daily_metrics(
        load_forecast_actual_pairs(Inputs(spark, data_dir), as_of)
    )


def forecast_error_breakdown(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Break down published forecast errors by weather condition and hour of day."""
    return accuracy.errors_by_condition_and_hour(
        load_forecast_actual_pairs(Inputs(spark, data_dir), as_of)
    )


def forecast_skill(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score the published forecasts against a naive baseline that repeats the last complete day."""
    return accuracy.compute_skill_score(
        load_forecast_actual_pairs(Inputs(spark, data_dir), as_of, with_naive=True)
    )


def accuracy_drift(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Flag the sites whose forecast error has recently doubled."""
    return accuracy.detect_drift(
        load_forecast_actual_pairs(Inputs(spark, data_dir), as_of)
    )


def area_imbalance(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each price area's imbalance between forecast and actual totals, and its value at spot prices."""
    inputs = Inputs(spark, data_dir)
    return accuracy.compute_imbalance(
        _load_area_pairs(inputs, as_of), inputs.table("spot_prices")
    )


def error_quantiles_approx(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute approximate forecast error quantiles per price area and hour of day."""
    return accuracy.compute_error_quantiles(
        _load_area_pairs(Inputs(spark, data_dir), as_of)
    )
