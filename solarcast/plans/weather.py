"""Jobs that process the hourly weather data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from solarcast.functions.clock import next_day
from solarcast.operators import weather
from solarcast.plans import DEFAULT_AS_OF
from solarcast.sources.inputs import Inputs


def translate_condition_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each weather record's condition symbol to the model's code, and surface unmapped symbols."""
    inputs = Inputs(spark, data_dir)
    codes_df = inputs.table("condition_codes")
    return weather.translate_symbols(inputs.table("weather_hourly"), codes_df)


def weather_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the weather as of 15:00 on the previous day, to avoid look-ahead bias in backtests."""
    return weather.get_weather_at_cutoff(
        Inputs(spark, data_dir).table("weather_hourly")
    )


def cloud_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the day-ahead cloud forecast against observed cloud cover."""
    return weather.compute_daily_cloud_errors(
        Inputs(spark, data_dir).table("weather_hourly")
    )


def borrow_neighbour_weather(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Impute missing hours in tomorrow's cloud forecast from the nearest site with a complete forecast."""
    inputs = Inputs(spark, data_dir)
    weather_df = inputs.table("weather_hourly")
    return weather.impute_cloud_from_nearest_site(
        weather_df, inputs.table("sites"), next_day(as_of)
    )
