"""Build the quarter-hour view from its source tables and upsert power measurements into it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.columns import (
    AZIMUTH,
    CONDITION,
    DAYLIGHT,
    ELEVATION,
    POWER,
    QUARTER_HOUR_KEY,
    WEATHER_MEASURES,
)
from solarcast.functions.clock import day_of, hour_start
from solarcast.operators.joins import lookup_join
from solarcast.operators.revisions import (
    HOUR_KEY,
    PRICE_KEY,
    current_prices,
    current_readings,
    get_latest_weather,
    newest,
)
from solarcast.operators.weather import with_condition_code
from solarcast.scratch import stage
from solarcast.sources.schemas import VIEW_SCHEMA


def build_quarter_view(
    readings: DataFrame,
    weather: DataFrame,
    sun: DataFrame,
    prices: DataFrame,
    sites: DataFrame,
    codes: DataFrame,
) -> DataFrame:
    """Join the latest record from each source into one row per inverter and quarter-hour.

    `row_id` is the reading's ID. Each source is deduplicated on its join key first, so no join
    drops or duplicates a quarter-hour.
    """
    coded_weather = with_condition_code(get_latest_weather(weather), codes)
    sun_position = newest(sun.where("hour_ts IS NOT NULL"), HOUR_KEY, ["sun_id"])
    hourly_features = stage(
        coded_weather.select(*HOUR_KEY, *WEATHER_MEASURES, CONDITION).join(
            sun_position.select(*HOUR_KEY, AZIMUTH, ELEVATION), list(HOUR_KEY), "full"
        )
    )
    site_areas = sites.select("site_id", "price_area")
    raw_keys = readings.select("site_id", hour_start().alias("hour_ts"))
    reading_counts = (
        readings.groupBy("site_id", "ts").count().join(site_areas, "site_id")
    )
    price_key_counts = reading_counts.groupBy(*PRICE_KEY).agg(
        F.sum("count").alias("count")
    )

    view = current_readings(readings).withColumnRenamed("reading_id", "row_id")
    view = lookup_join(view, site_areas, ["site_id"], "left", raw_keys)
    view = lookup_join(
        view, current_prices(prices), PRICE_KEY, "left", key_counts=price_key_counts
    )
    view = lookup_join(
        view.withColumn("hour_ts", hour_start()),
        hourly_features,
        HOUR_KEY,
        "left",
        raw_keys,
    )
    return view.select(*VIEW_SCHEMA.names)


def find_changed_days(stored: DataFrame, view: DataFrame) -> list[date | None]:
    """Return the days in `view` whose row IDs differ from those in `stored`.

    None represents rows with a null timestamp. Each side is aggregated to one checksum per day,
    which avoids shuffling individual rows.
    """
    checksum = F.bit_xor(F.xxhash64("row_id"))
    old_checksums, new_checksums = (
        df.where("row_id IS NOT NULL").groupBy(day_of()).agg(checksum)
        for df in (stored, view)
    )
    return [day for day, _ in new_checksums.subtract(old_checksums).collect()]


def append_new_rows(stored: DataFrame, view: DataFrame) -> DataFrame:
    """Return `stored` plus the rows of `view` whose `row_id` is not already stored.

    A measurement previously inserted without a matching view row is replaced by any new row for
    the same inverter and quarter-hour. The new row takes the measured power, if it is not null.
    """
    new_rows = stage(
        view.where("row_id IS NOT NULL").join(
            stored.select("row_id").hint("merge"), "row_id", "left_anti"
        )
    )
    inserted = stored.where("row_id IS NULL")
    enriched = lookup_join(
        new_rows,
        inserted.select(*QUARTER_HOUR_KEY, F.col(POWER).alias("measured_w")),
        QUARTER_HOUR_KEY,
        "left",
    )
    return (
        stored.where("row_id IS NOT NULL")
        .unionByName(
            enriched.withColumn(POWER, F.coalesce("measured_w", POWER)).drop(
                "measured_w"
            )
        )
        .unionByName(
            inserted.join(
                new_rows.select(*QUARTER_HOUR_KEY).distinct(),
                list(QUARTER_HOUR_KEY),
                "left_anti",
            )
        )
    )


def merge_measurements(view: DataFrame, measurements: DataFrame) -> DataFrame:
    """Upsert measured power into the view, adding `old_power_w` and the `action` taken on each row.

    `measurements` must have one row per inverter and quarter-hour. Each measurement updates all
    matching view rows, or is inserted with a null `row_id` if there is no match.
    """
    measured_power = measurements.select(
        *QUARTER_HOUR_KEY, F.col(POWER).alias("measured_w")
    )
    merged_power = F.coalesce("measured_w", POWER)
    action = F.when(merged_power.eqNullSafe(F.col(POWER)), "kept").otherwise("updated")
    existing = (
        lookup_join(view, measured_power, QUARTER_HOUR_KEY, "left")
        .withColumns(
            {"old_power_w": F.col(POWER), "action": action, POWER: merged_power}
        )
        .drop("measured_w")
    )
    existing_keys = view.select(*QUARTER_HOUR_KEY).distinct().hint("merge")
    unmatched = measurements.join(existing_keys, list(QUARTER_HOUR_KEY), "left_anti")
    inserted = unmatched.select(
        *QUARTER_HOUR_KEY, POWER, DAYLIGHT, F.lit("inserted").alias("action")
    )
    return existing.unionByName(inserted, allowMissingColumns=True)
