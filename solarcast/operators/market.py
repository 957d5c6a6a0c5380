"""Combine forecast production with day-ahead prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.columns import PRICE
from solarcast.functions.clock import hour_start, minutes_interval, quarter_start
from solarcast.functions.energy import kwh, total, total_kwh
from solarcast.operators.joins import lookup_join
from solarcast.operators.revisions import get_latest_forecasts, current_prices
from solarcast.operators.spans import find_consecutive_runs
from solarcast.scratch import stage


def forecast_energy(forecasts: DataFrame) -> DataFrame:
    """Return `energy_kwh` per site and timestamp from the latest issued forecasts.

    Summing over inverters removes downstream skew: a solar park has no more rows than a rooftop site.
    """
    by_site_quarter = get_latest_forecasts(forecasts).groupBy("site_id", "ts")
    return by_site_quarter.agg(total_kwh("issued_w").alias("energy_kwh"))


def find_negative_price_windows(
    energy: DataFrame, sites: DataFrame, prices: DataFrame
) -> DataFrame:
    """Find runs of negative prices per area, with the forecast energy and producing site count of each.

    The range join is implemented as an equi-join on the hourly buckets a window overlaps, then a filter.
    """
    window_key = ["price_area", "start_ts"]
    negative_prices = (
        current_prices(prices)
        .where(F.col(PRICE) < 0)
        .withColumnRenamed(PRICE, "min_price")
    )
    windows = stage(
        find_consecutive_runs(negative_prices, ["price_area"], {"min_price": F.min})
    )
    hours = F.sequence(hour_start("start_ts"), F.col("end_ts"), minutes_interval(60))
    window_hours = windows.select(
        *window_key, "end_ts", F.explode(hours).alias("hour_ts")
    )
    production = (
        energy.where("energy_kwh > 0")
        .join(sites.select("site_id", "price_area"), "site_id")
        .withColumn("hour_ts", hour_start())
    )
    exposure = (
        lookup_join(production, window_hours, ["price_area", "hour_ts"])
        .where("ts >= start_ts AND ts < end_ts")
        .groupBy(*window_key)
        .agg(
            F.sum("energy_kwh").alias("forecast_kwh"),
            F.count_distinct("site_id").alias("n_sites"),
        )
    )
    return windows.join(exposure, window_key, "left").fillna(
        0, ["forecast_kwh", "n_sites"]
    )


def build_area_profile(predictions: DataFrame) -> DataFrame:
    """Aggregate predicted energy and its market value per `price_area` and quarter-hour."""
    energy, price = kwh("predicted_w"), F.col(PRICE)
    return predictions.groupBy("price_area", quarter_start().alias("quarter_ts")).agg(
        F.count_distinct("site_id").alias("n_sites"),
        total(energy).alias("energy_kwh"),
        total(energy * price).alias("value_sek"),
        total(F.when(price.isNull(), energy)).alias("unpriced_kwh"),
    )
