"""Fleet production metrics: energy totals, market value and underperforming inverters."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarcast.columns import (
    CLOUD,
    ELEVATION,
    INVERTER_KEY,
    POWER,
    PRICE,
    QUARTER_HOUR_KEY,
)
from solarcast.functions.clock import day_of
from solarcast.functions.energy import (
    HOURS_PER_ROW,
    clip_negative,
    kwh,
    total,
    total_kwh,
)
from solarcast.functions.metrics import population_stddev, approx_quantiles
from solarcast.functions.sun import is_sun_up
from solarcast.operators.joins import lookup_join
from solarcast.operators.ranking import with_position
from solarcast.operators.registers import filter_rated_inverters, with_price_area
from solarcast.operators.revisions import row_write_order
from solarcast.scratch import stage

# HyperLogLog sketches use 2**14 registers, for a standard error below 1%.
SKETCH_BITS = 14


def watts_per_rated_kw() -> Column:
    """Normalize power by the inverter's rating so that rooftop sites and solar parks are comparable."""
    return F.col(POWER) * 1000 / F.col("peak_w")


def compute_daily_energy(view: DataFrame, as_of: date) -> DataFrame:
    """Aggregate measured kWh per site and day, flagging days before `as_of` as `finished`."""
    return (
        view.where("ts IS NOT NULL")
        .groupBy("site_id", day_of().alias("energy_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count(POWER).alias("measured_rows"),
            total_kwh(POWER).alias("energy_kwh"),
            F.max(POWER).alias("max_power_w"),
        )
        .withColumn("finished", F.col("energy_date") < F.lit(as_of))
    )


def compute_weekly_rollup(history: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate measured kWh by price area and week, with subtotals for each and a fleet total.

    Rows are pre-aggregated per site and week to reduce the input to the join and the cube.
    """
    week_start = F.date_sub(day_of(), F.weekday(day_of()))
    site_weeks = (
        history.where(F.col(POWER).isNotNull())
        .groupBy("site_id", week_start.alias("week_start"))
        .agg(F.count("*").alias("n_rows"), total_kwh(POWER).alias("energy_kwh"))
    )
    levels = F.lit(["area_week", "area", "week", "total"])
    return (
        with_price_area(site_weeks, sites)
        .cube("price_area", "week_start")
        .agg(
            levels[F.grouping_id()].alias("level"),
            F.count_distinct("site_id").alias("n_sites"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("energy_kwh").alias("energy_kwh"),
        )
        .select("level", "price_area", "week_start", "n_sites", "n_rows", "energy_kwh")
    )


def compute_monthly_value(history: DataFrame) -> DataFrame:
    """Aggregate energy, market value and energy produced at negative prices per site and month."""
    energy, price = kwh(POWER), F.col(PRICE)
    return (
        history.where(F.col(POWER).isNotNull())
        .groupBy("site_id", F.trunc(day_of(), "month").alias("month_start"))
        .agg(
            total(energy).alias("energy_kwh"),
            total(F.when(price.isNotNull(), energy)).alias("priced_kwh"),
            total(F.when(price < 0, energy)).alias("negative_price_kwh"),
            total(energy * price).alias("value_sek"),
        )
        .withColumn("captured_price", F.try_divide("value_sek", "priced_kwh"))
    )


def yield_by_sun_and_cloud(history: DataFrame, inverters: DataFrame) -> DataFrame:
    """Aggregate watts per rated kW in bins of 5 degrees of elevation and 10 percentage points of cloud cover."""
    daytime = history.where(
        F.col(POWER).isNotNull() & is_sun_up() & F.col(CLOUD).between(0, 100)
    )
    elevation_band = 5 * F.floor(F.col(ELEVATION) / 5)
    cloud_band = F.least(10 * F.floor(F.col(CLOUD) / 10), F.lit(90)).cast("int")
    return (
        filter_rated_inverters(daytime, inverters)
        .groupBy(elevation_band.alias("elevation_band"), cloud_band.alias("cloud_band"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("site_id").alias("n_sites"),
            F.avg(watts_per_rated_kw()).alias("mean_yield"),
            population_stddev(watts_per_rated_kw()).alias("sd_yield"),
        )
    )


def rank_weakest_inverters(
    history: DataFrame,
    inverters: DataFrame,
    sites: DataFrame,
    limit: int = 3,
    min_quarters: int = 90,
) -> DataFrame:
    """Return the `limit` inverters with the lowest kWh per rated kW, and the median, per price area and day.

    Only inverter-days with at least `min_quarters` measured quarter-hours are included. The ranking
    and the exact median share one distributed sort, since one area may contain much of the fleet.
    """
    area_day_key = ["price_area", "energy_date"]
    inverter_days = stage(
        history.groupBy(*QUARTER_HOUR_KEY)
        .agg(F.max_by(POWER, row_write_order()).alias(POWER))
        .groupBy(*INVERTER_KEY, day_of().alias("energy_date"))
        .agg(
            F.count(POWER).alias("measured"), F.sum(clip_negative(POWER)).alias("watts")
        )
        .where(F.col("measured") >= min_quarters)
    )
    site_areas = sites.select("site_id", "price_area").dropna()
    yields = lookup_join(
        filter_rated_inverters(inverter_days, inverters),
        site_areas,
        ["site_id"],
        key_source=inverter_days,
    ).select(
        *area_day_key,
        *INVERTER_KEY,
        (F.col("watts") * HOURS_PER_ROW / F.col("peak_w")).alias("yield_kwh_per_kw"),
    )
    ranked = with_position(
        yields, area_day_key, [F.round("yield_kwh_per_kw", 9), *INVERTER_KEY]
    )
    is_bottom_n = F.col("position") < limit
    is_median_row = F.expr("position IN ((group_rows - 1) div 2, group_rows div 2)")
    median = F.avg(F.when(is_median_row, F.col("yield_kwh_per_kw"))).over(
        Window.partitionBy(*area_day_key)
    )
    return (
        ranked.where(is_bottom_n | is_median_row)
        .withColumn("median_yield", median)
        .where(is_bottom_n)
        .selectExpr(
            *area_day_key,
            "int(position + 1) AS rank",
            *INVERTER_KEY,
            "yield_kwh_per_kw",
            "group_rows AS n_inverters",
            "median_yield",
        )
    )


def compute_daytime_power_quantiles(history: DataFrame) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile of daytime power per site."""
    quantiles = approx_quantiles(POWER, {"p50_w": 0.5, "p90_w": 0.9, "p99_w": 0.99})
    daytime = history.where(is_sun_up() & F.col(POWER).isNotNull())
    return daytime.groupBy("site_id").agg(F.count("*").alias("n_rows"), *quantiles)


def count_producing_inverters(view: DataFrame, sites: DataFrame) -> DataFrame:
    """Estimate distinct producing inverters per price area, daily and over a trailing 7-day window.

    The weekly count merges seven daily HyperLogLog sketches instead of scanning the rows seven times.
    """
    inverter_days = (
        view.where(F.col("ts").isNotNull() & (F.col(POWER) > 0))
        .groupBy(*INVERTER_KEY, day_of().alias("energy_date"))
        .count()
    )
    daily_sketches = (
        with_price_area(inverter_days, sites)
        .groupBy("price_area", "energy_date")
        .agg(
            F.sum("count").alias("n_rows"),
            F.hll_sketch_agg("inverter_id", SKETCH_BITS).alias("sketch"),
        )
    )
    week_window = (
        Window.partitionBy("price_area")
        .orderBy(F.unix_date("energy_date"))
        .rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "price_area",
        "energy_date",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("inverters_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "inverters_week"
        ),
    )
