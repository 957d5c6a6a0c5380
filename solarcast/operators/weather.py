"""Hourly weather operators: condition codes, point-in-time lookups, forecast errors and imputation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarcast.columns import CLOUD, CONDITION, WEATHER_MEASURES
from solarcast.functions import metrics
from solarcast.functions.clock import (
    day_of,
    forecast_cutoff,
    hour_start,
    day_start,
    minutes_interval,
    is_on_day,
)
from solarcast.operators.joins import lookup_join, salt_join_inputs
from solarcast.operators.nearest import find_nearest_donors
from solarcast.operators.revisions import FETCH_ORDER, HOUR_KEY, get_latest_weather
from solarcast.scratch import stage

HOURS_PER_DAY = 24


def with_condition_code(weather: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the normalized `symbol` and its numeric code, which is null if the symbol is not in `codes`."""
    symbol = F.nullif(F.lower(F.trim("condition_symbol")), F.lit(""))
    code_lookup = codes.select("symbol", F.col("code").alias(CONDITION))
    return lookup_join(
        weather.withColumn("symbol", symbol), code_lookup, ["symbol"], "left"
    )


def translate_symbols(weather: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each fetch's symbol, condition code and lookup status (`known`, `unknown` or `missing`)."""
    status = (
        F.when(F.col("symbol").isNull(), "missing")
        .when(F.col(CONDITION).isNull(), "unknown")
        .otherwise("known")
    )
    return with_condition_code(weather, codes).select(
        "weather_id", *HOUR_KEY, "symbol", CONDITION, status.alias("status")
    )


def get_weather_at_cutoff(weather: DataFrame) -> DataFrame:
    """Return the latest fetch as of the forecast cutoff and the count of later fetches, per site and hour."""
    is_within_cutoff = F.col("fetched_at") <= forecast_cutoff(day_of("hour_ts"))
    fetch = F.struct("weather_id", "fetched_at", *WEATHER_MEASURES, "condition_symbol")
    return (
        weather.where("hour_ts IS NOT NULL")
        .groupBy(*HOUR_KEY)
        .agg(
            F.max_by(fetch, F.when(is_within_cutoff, F.struct(*FETCH_ORDER))).alias(
                "known"
            ),
            F.count_if(~is_within_cutoff).alias("later_fetches"),
        )
        .select(*HOUR_KEY, "known.*", "later_fetches")
    )


def join_weather_as_of(
    readings: DataFrame, weather: DataFrame, value_columns: list[str]
) -> DataFrame:
    """Add `weather_id` and `value_columns` from the latest fetch for each reading's hour, as of `written_at`.

    This as-of join uses a union and a window to avoid materializing reading-fetch pairs. A single
    shuffle partitions readings and fetches by site and hour. Skewed keys are salted, with their
    fetches replicated to every salt bucket. Duplicate readings are collapsed into one row.
    """
    fetches = weather.dropna(subset=[*HOUR_KEY, "fetched_at"]).select(
        *HOUR_KEY,
        F.col("fetched_at").alias("written_at"),
        F.struct(*FETCH_ORDER, *value_columns).alias("fetch")
    )
    salted_readings, fetches = salt_join_inputs(
        readings.withColumn("hour_ts", hour_start()), fetches, list(HOUR_KEY)
    )
    as_of_window = Window.partitionBy(*HOUR_KEY, "_salt").orderBy("written_at")
    weather_columns = {
        name: F.col("match")[name] for name in ("weather_id", *value_columns)
    }
    return (
        salted_readings.unionByName(fetches, allowMissingColumns=True)
        .withColumn("match", F.max("fetch").over(as_of_window))
        .where(F.col("fetch").isNull())
        .withColumns(weather_columns)
        .dropDuplicates(salted_readings.columns)
        .select(*readings.columns, *weather_columns)
    )


def compute_daily_cloud_errors(weather: DataFrame) -> DataFrame:
    """Compute error metrics for day-ahead cloud cover forecasts, per site and day.

    The observed value is the latest one fetched at or after the start of the hour.
    """
    fetched_at = F.col("fetched_at")
    fetch_order = F.struct(*FETCH_ORDER)
    is_day_ahead = fetched_at < day_start(day_of("hour_ts"))
    is_observation = fetched_at >= F.col("hour_ts")
    hourly_pairs = (
        weather.where(F.col(CLOUD).isNotNull() & (is_day_ahead | is_observation))
        .groupBy(*HOUR_KEY)
        .agg(
            F.max_by(CLOUD, F.when(is_day_ahead, fetch_order)).alias("forecast"),
            F.max_by(CLOUD, F.when(is_observation, fetch_order)).alias("observed"),
        )
        .dropna()
    )
    forecast = F.col("forecast")
    observed = F.col("observed")
    abs_error = F.abs(forecast - observed)
    return hourly_pairs.groupBy("site_id", day_of("hour_ts").alias("weather_date")).agg(
        F.count("*").alias("n_hours"),
        metrics.bias(observed, forecast).alias("bias"),
        metrics.mae(observed, forecast).alias("mae"),
        F.max(abs_error).alias("max_abs_error"),
        F.min_by("hour_ts", F.struct(-abs_error, "hour_ts")).alias("worst_hour_ts"),
    )


def compute_cloud_mae(weather: DataFrame) -> DataFrame:
    """Compute `cloud_mae`, each site's day-ahead cloud cover MAE over all observed hours."""
    weighted_mae = F.sum(F.col("mae") * F.col("n_hours")) / F.sum("n_hours")
    return (
        compute_daily_cloud_errors(weather)
        .groupBy("site_id")
        .agg(weighted_mae.alias("cloud_mae"))
    )


def impute_cloud_from_nearest_site(
    weather: DataFrame, sites: DataFrame, day: date, radius_km: float = 100.0
) -> DataFrame:
    """Impute missing hourly cloud cover on `day` from the nearest site in range that has all 24 hours."""
    is_whole_hour_on_day = is_on_day(day, "hour_ts") & (
        F.col("hour_ts") == hour_start("hour_ts")
    )
    valid_fetches = weather.where(is_whole_hour_on_day & F.col(CLOUD).isNotNull())
    available_hours = valid_fetches.groupBy("site_id").agg(
        F.collect_set(F.hour("hour_ts")).alias("hours")
    )
    missing_hours = F.array_except(
        F.lit(list(range(HOURS_PER_DAY))), F.coalesce("hours", F.array())
    )
    site_coverage = stage(
        sites.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
        .join(available_hours, "site_id", "left")
        .select("site_id", "latitude", "longitude", missing_hours.alias("lacking"))
    )
    recipients = site_coverage.where("size(lacking) > 0")
    donors = site_coverage.where("size(lacking) = 0")
    gaps = (
        recipients.join(
            find_nearest_donors(recipients, donors, radius_km), "site_id", "left"
        )
        .withColumn("hour", F.explode("lacking"))
        .withColumn("hour_ts", day_start(day) + minutes_interval(60) * F.col("hour"))
        .select(*HOUR_KEY, "donor_site_id", "distance_km")
    )
    donor_cloud = get_latest_weather(valid_fetches).selectExpr(
        "site_id AS donor_site_id", "hour_ts", CLOUD
    )
    return lookup_join(gaps, donor_cloud, ["donor_site_id", "hour_ts"], "left").select(
        *gaps.columns, CLOUD
    )
