"""Jobs that schedule energy sales and battery storage from forecasts and prices, and report energy balances."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from solarcast.functions.clock import is_before_day
from solarcast.operators import battery, household, market
from solarcast.plans import DEFAULT_AS_OF
from solarcast.scratch import stage
from solarcast.sources.inputs import Inputs
from solarcast.sources.outputs import Outputs


def _load_market_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    energy = market.forecast_energy(inputs.table("issued_forecasts"))
    return energy, inputs.table("sites"), inputs.table("spot_prices")


def negative_price_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods of negative prices and the forecast energy that would sell at a loss."""
    return market.find_negative_price_windows(*_load_market_inputs(spark, data_dir))


def battery_full_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the quarter-hour in which each day's forecast production would fully charge the site's battery."""
    inputs = Inputs(spark, data_dir)
    return battery.compute_fill_times(
        market.forecast_energy(inputs.table("issued_forecasts")), inputs.table("sites")
    )


def store_or_sell_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a greedy schedule that charges each battery in the day's cheapest quarter-hours and sells the rest."""
    return battery.build_greedy_schedule(*_load_market_inputs(spark, data_dir))


def battery_control_schedule(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decide whether to charge, discharge, sell or curtail for each site and quarter-hour.

    Writes `battery_schedule`, which the battery controllers consume.
    """
    schedule = battery.build_control_schedule(*_load_market_inputs(spark, data_dir))
    return Outputs(spark, output_dir).save("battery_schedule", schedule)


def battery_schedule_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily gain from following the battery schedule versus selling all energy immediately."""
    return battery.compute_schedule_value(
        battery.build_control_schedule(*_load_market_inputs(spark, data_dir))
    )


def household_energy_balance(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Simulate each household's battery from meter data alone and compute each past day's energy balance."""
    inputs = Inputs(spark, data_dir)
    load = inputs.table("household_load").where(is_before_day(as_of))
    production_and_load = stage(
        household.join_production_and_load(inputs.view(before=as_of), load)
    )
    batteries = household.get_valid_batteries(
        inputs.table("sites"), inputs.table("batteries")
    )
    return household.compute_energy_balance(production_and_load, batteries)
