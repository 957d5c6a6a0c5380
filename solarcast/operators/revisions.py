"""Select the latest version of records that have been written more than once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarcast.columns import POWER, PRICE, QUARTER_HOUR_KEY

READING_ORDER = ("written_at", "reading_id")
FETCH_ORDER = ("fetched_at", "weather_id")
HOUR_KEY = ("site_id", "hour_ts")
PRICE_KEY = ("price_area", "ts")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the latest `limit` rows per key by `order_by`, ranked in `age` with 1 as the latest.

    Spark pushes a row-number limit of up to 1000 into each map task before the shuffle, so a group
    of any size shuffles at most `limit` rows per task.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return df.withColumn("age", F.row_number().over(latest_first)).where(
        f"age <= {limit}"
    )


def newest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int = 1
) -> DataFrame:
    """Return the latest `limit` rows per key, preserving the input schema."""
    return get_latest_records(df, keys, order_by, limit).drop("age")


def row_write_order() -> Column:
    """Return a sort key for the write order of view rows. Merged-in rows have no id and sort as the oldest."""
    return F.coalesce("row_id", F.lit(-(2**63)))


def is_measurement() -> Column:
    """Return whether a reading is a measurement rather than a placeholder written in advance."""
    is_measured = F.col(POWER).isNotNull() & (F.col("written_at") >= F.col("ts"))
    return F.col("ts").isNotNull() & is_measured


def current_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading per inverter and quarter-hour, including placeholders."""
    return newest(readings.where("ts IS NOT NULL"), QUARTER_HOUR_KEY, READING_ORDER)


def current_measurements(readings: DataFrame) -> DataFrame:
    """Return the latest measurement per inverter and quarter-hour."""
    return newest(readings.where(is_measurement()), QUARTER_HOUR_KEY, READING_ORDER)


def get_latest_weather(weather: DataFrame) -> DataFrame:
    """Return the most recently fetched weather per site and hour."""
    return newest(weather.where("hour_ts IS NOT NULL"), HOUR_KEY, FETCH_ORDER)


def current_prices(prices: DataFrame) -> DataFrame:
    """Return the latest published price per area and quarter-hour."""
    return newest(prices, PRICE_KEY, ("published_at", "price_id")).select(
        *PRICE_KEY, PRICE
    )


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest issued power forecast per inverter and quarter-hour."""
    return forecasts.groupBy(*QUARTER_HOUR_KEY).agg(
        F.max_by("issued_w", "entry_id").alias("issued_w")
    )
