"""Jobs that report on the fleet's historical production."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from solarcast.operators import production
from solarcast.plans import DEFAULT_AS_OF
from solarcast.sources.inputs import Inputs


def energy_daily(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate measured power to kWh per site and day."""
    return production.compute_daily_energy(Inputs(spark, data_dir).view(), as_of)


def energy_rollup(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Roll up measured energy by price area and week, with subtotals and a fleet total."""
    inputs = Inputs(spark, data_dir)
    sites = inputs.table("sites")
    return production.compute_weekly_rollup(inputs.past(as_of), sites)


def production_value(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the value of each site's monthly production at quarter-hourly spot prices."""
    return production.compute_monthly_value(Inputs(spark, data_dir).past(as_of))


def power_curve(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate the fleet's yield by sun elevation and cloud cover."""
    inputs = Inputs(spark, data_dir)
    inverters = inputs.table("inverters")
    return production.yield_by_sun_and_cloud(inputs.past(as_of), inverters)


def weak_inverter_ranking(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank the three lowest-performing inverters per price area and day, relative to the area median."""
    inputs = Inputs(spark, data_dir)
    sites = inputs.table("sites")
    inverters = inputs.table("inverters")
    return production.rank_weakest_inverters(inputs.past(as_of), inverters, sites)


def power_quantiles_approx(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate each site's typical and near-peak daytime power using quantiles, which are robust to spikes."""
    return production.compute_daytime_power_quantiles(
        Inputs(spark, data_dir).past(as_of)
    )


def producing_inverters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of producing inverters per price area, daily and over the trailing week."""
    inputs = Inputs(spark, data_dir)
    sites = inputs.table("sites")
    return production.count_producing_inverters(inputs.view(), sites)
