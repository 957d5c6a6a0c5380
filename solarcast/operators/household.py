"""Household energy balance, with a self-consumption battery driven only by meter readings.

The battery charges from any surplus and discharges to cover any deficit, within its limits. Its charge
level carries over between days, but no task has to replay a site's full history. A day maps a starting
level x to x plus the day's net change, clamped between the end levels of an initially empty and an
initially full battery. A prefix scan over those three values gives each day's starting level, and each
day is then simulated independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarcast.columns import POWER, QUARTER_HOUR_KEY
from solarcast.functions.clock import day_of
from solarcast.functions.energy import clip_negative, kwh
from solarcast.operators.joins import lookup_join
from solarcast.operators.revisions import row_write_order
from solarcast.scratch import stage


def get_valid_batteries(sites: DataFrame, batteries: DataFrame) -> DataFrame:
    """Return batteries with positive capacity and valid settings: site_id, battery_kwh, max_power_w, efficiency."""
    valid_settings = batteries.where(
        "max_power_w > 0 AND efficiency > 0 AND efficiency <= 1 AND wear_sek_kwh >= 0"
    )
    battery_sites = sites.where("battery_kwh > 0").join(valid_settings, "site_id")
    return battery_sites.select("site_id", "battery_kwh", "max_power_w", "efficiency")


def join_production_and_load(view: DataFrame, load: DataFrame) -> DataFrame:
    """Inner-join `produced_kwh`, summed over each inverter's latest row, to the latest `load_kwh` by site and time."""
    production = view.groupBy(*QUARTER_HOUR_KEY).agg(
        kwh(F.max_by(POWER, row_write_order())).alias("produced_kwh")
    )
    return (
        production.unionByName(load, allowMissingColumns=True)
        .groupBy("site_id", "ts")
        .agg(
            F.sum("produced_kwh").alias("produced_kwh"),
            kwh(F.max_by("load_w", "load_id")).alias("load_kwh"),
        )
        .dropna()
    )


def compute_energy_balance(readings: DataFrame, batteries: DataFrame) -> DataFrame:
    """Compute the kWh produced, consumed, charged, discharged, sold and bought per site and day.

    `readings` is the output of `join_production_and_load`. A battery starts empty, incurs losses only
    when charging, and keeps its charge overnight and across data gaps.
    """
    daily_changes = stage(_collect_daily_changes(readings, batteries))
    simulated = daily_changes.join(
        _compute_starting_levels(daily_changes), ["site_id", "energy_date"]
    ).withColumn("end", _simulate_day(F.col("start")))
    charged_kwh = F.col("end.gained") / F.col("efficiency")
    return simulated.select(
        "site_id",
        "energy_date",
        F.size("changes").cast("long").alias("n_quarters"),
        "produced_kwh",
        "load_kwh",
        charged_kwh.alias("charged_kwh"),
        F.col("end.lost").alias("discharged_kwh"),
        clip_negative(F.col("surplus_kwh") - charged_kwh).alias("sold_kwh"),
        clip_negative(F.col("deficit_kwh") - F.col("end.lost")).alias("bought_kwh"),
        F.col("end.level").alias("end_level_kwh"),
    )


def _clamp(value: Column, low: Column, high: Column) -> Column:
    return F.least(F.greatest(value, low), high)


def _collect_daily_changes(readings: DataFrame, batteries: DataFrame) -> DataFrame:
    """Aggregate readings per site and day, collecting the requested charge level `changes` in time order."""
    net_kwh = F.col("produced_kwh") - F.col("load_kwh")
    limit_kwh = kwh("max_power_w")
    change = _clamp(net_kwh, -limit_kwh, limit_kwh) * F.when(
        net_kwh > 0, F.col("efficiency")
    ).otherwise(1)
    return (
        lookup_join(readings, stage(batteries), ["site_id"], "left")
        .fillna({"battery_kwh": 0, "max_power_w": 0, "efficiency": 1})
        .groupBy("site_id", day_of().alias("energy_date"), "battery_kwh", "efficiency")
        .agg(
            F.sum("produced_kwh").alias("produced_kwh"),
            F.sum("load_kwh").alias("load_kwh"),
            F.sum(clip_negative(net_kwh)).alias("surplus_kwh"),
            F.sum(clip_negative(-net_kwh)).alias("deficit_kwh"),
            F.sort_array(F.collect_list(F.struct("ts", change.alias("change"))))[
                "change"
            ].alias("changes"),
        )
    )


def _simulate_day(start_level: Column) -> Column:
    """Apply a day's changes and return the final `level` and the total kWh stored (`gained`) and discharged (`lost`)."""

    def make_state(level: Column, stored: Column, discharged: Column) -> Column:
        return F.struct(
            level.alias("level"), stored.alias("gained"), discharged.alias("lost")
        )

    def apply_change(state: Column, change: Column) -> Column:
        level = _clamp(state["level"] + change, F.lit(0.0), F.col("battery_kwh"))
        delta = level - state["level"]
        return make_state(
            level,
            state["gained"] + clip_negative(delta),
            state["lost"] + clip_negative(-delta),
        )

    return F.aggregate(
        "changes", make_state(start_level, F.lit(0.0), F.lit(0.0)), apply_change
    )


def _compute_starting_levels(daily_changes: DataFrame) -> DataFrame:
    """Compute the charge level at the `start` of each site-day.

    Only one summary per day is collected, so a site's array is bounded by the number of calendar days.
    """
    daily_summary = F.struct(
        "energy_date",
        F.aggregate("changes", F.lit(0.0), lambda acc, change: acc + change).alias(
            "net"
        ),
        _simulate_day(F.lit(0.0))["level"].alias("from_empty"),
        _simulate_day(F.col("battery_kwh"))["level"].alias("from_full"),
    )

    def append_next_level(levels: Column, day: Column) -> Column:
        unclamped = F.element_at(levels, -1) + day["net"]
        return F.array_append(
            levels, _clamp(unclamped, day["from_empty"], day["from_full"])
        )

    return (
        daily_changes.groupBy("site_id")
        .agg(F.sort_array(F.collect_list(daily_summary)).alias("days"))
        .select(
            "site_id",
            "days.energy_date",
            F.aggregate("days", F.lit([0.0]), append_next_level).alias("start"),
        )
        .select("site_id", F.inline(F.arrays_zip("energy_date", "start")))
    )
