"""Battery scheduling based on each site's forecast and the day-ahead prices.

Every schedule starts the day with an empty battery. The input is `forecast_energy`, which has one row
per site and timestamp, so the largest group is one site-day regardless of the number of inverters.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarcast.columns import PRICE
from solarcast.functions.clock import day_of
from solarcast.functions.energy import HOURS_PER_ROW, clip_negative, total
from solarcast.numerics.arbitrage import CHARGE_SCHEDULE_TYPE, best_moves
from solarcast.operators.joins import lookup_join
from solarcast.operators.revisions import PRICE_KEY, current_prices

# Energy amounts below this are treated as floating-point noise.
TOLERANCE_KWH = 1e-9

# In priority order: a quarter-hour's action is the first whose column exceeds the tolerance.
ACTION_COLUMNS = {
    "charge": "charge_kwh",
    "discharge": "discharge_kwh",
    "curtail": "curtailed_kwh",
    "sell": "sold_kwh",
}


@dataclass(frozen=True)
class BatteryConfig:
    """Fleet-wide battery parameters. Each battery's capacity comes from the sites table.

    Attributes:
        efficiency: Round-trip efficiency, the fraction of charged energy that can be discharged.
        hours_to_fill: Minimum time to fully charge or discharge a battery.
        wear_sek_kwh: Degradation cost per discharged kWh.
    """

    efficiency: float = 0.9
    hours_to_fill: float = 2.0
    wear_sek_kwh: float = 0.05

    def __post_init__(self):
        if (
            not 0 < self.efficiency <= 1
            or self.hours_to_fill <= 0
            or self.wear_sek_kwh < 0
        ):
            raise ValueError(
                "efficiency must be in (0, 1], hours positive and wear not negative"
            )


def _join_battery_capacity(energy: DataFrame, sites: DataFrame) -> DataFrame:
    battery_sites = sites.where("battery_kwh > 0").select(
        "site_id", "price_area", "battery_kwh"
    )
    return energy.join(battery_sites, "site_id").withColumn("forecast_date", day_of())


def compute_fill_times(energy: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the battery's fill time and the surplus per site and day, assuming all production is stored."""
    cumulative_kwh = F.sum("energy_kwh").over(
        Window.partitionBy("site_id", "forecast_date").orderBy("ts")
    )
    return (
        _join_battery_capacity(energy, sites)
        .withColumn("full", cumulative_kwh >= F.col("battery_kwh") - TOLERANCE_KWH)
        .groupBy("site_id", "forecast_date", "battery_kwh")
        .agg(
            F.sum("energy_kwh").alias("forecast_kwh"),
            F.min(F.when(F.col("full"), F.col("ts"))).alias("full_ts"),
        )
        .withColumn("surplus_kwh", clip_negative(F.expr("forecast_kwh - battery_kwh")))
    )


def build_greedy_schedule(
    energy: DataFrame, sites: DataFrame, prices: DataFrame
) -> DataFrame:
    """Fill each site's battery in the day's cheapest producing quarter-hours and sell the remaining energy."""
    production = _join_battery_capacity(energy.where("energy_kwh > 0"), sites)
    cheaper_window = (
        Window.partitionBy("site_id", "forecast_date")
        .orderBy(F.asc_nulls_last(PRICE), "ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_capacity = F.col("battery_kwh") - F.coalesce(
        F.sum("energy_kwh").over(cheaper_window), F.lit(0.0)
    )
    stored_kwh = F.least("energy_kwh", clip_negative(remaining_capacity))
    return (
        lookup_join(production, current_prices(prices), PRICE_KEY, "left")
        .select("site_id", "ts", "energy_kwh", PRICE, stored_kwh.alias("stored_kwh"))
        .withColumn("sold_kwh", F.expr("energy_kwh - stored_kwh"))
    )


def build_control_schedule(
    energy: DataFrame,
    sites: DataFrame,
    prices: DataFrame,
    battery: BatteryConfig = BatteryConfig(),
) -> DataFrame:
    """Schedule charging, discharging and selling per site and quarter-hour to maximise daily profit.

    A battery charges only from the site's own production. Nothing is sold at a negative price:
    energy that cannot be stored is curtailed instead. When the price is missing, the battery is idle
    and production is sold, as at sites without a battery. `state_kwh` is the dischargeable energy
    at the end of the quarter-hour, and `action` is its primary action.
    """
    capacity = F.greatest("battery_kwh", F.lit(0.0))
    site_energy = energy.join(
        sites.select("site_id", "price_area", "battery_kwh"), "site_id", "left"
    )
    schedule = (
        lookup_join(
            site_energy.withColumn("battery_kwh", capacity),
            current_prices(prices),
            PRICE_KEY,
            "left",
        )
        .groupBy("site_id", "battery_kwh", day_of())
        .agg(F.sort_array(F.collect_list(_offer_struct(battery))).alias("offer"))
        .withColumn(
            "move",
            F.arrow_udf(best_moves, CHARGE_SCHEDULE_TYPE)("offer", "battery_kwh"),
        )
        .select("site_id", "battery_kwh", F.inline(F.arrays_zip("offer", "move")))
    )
    delta = F.col("move.change")
    flows = schedule.select(
        "site_id",
        "offer.ts",
        "battery_kwh",
        f"offer.{PRICE}",
        "offer.energy_kwh",
        F.least(clip_negative(delta) / battery.efficiency, "offer.energy_kwh").alias(
            "charge_kwh"
        ),
        (clip_negative(delta) - delta).alias("discharge_kwh"),
        F.col("move.held").alias("state_kwh"),
    )
    return _with_sales(flows)


def compute_schedule_value(
    schedule: DataFrame, battery: BatteryConfig = BatteryConfig()
) -> DataFrame:
    """Compute the revenue from selling all energy immediately, and the schedule's gain, per site and day.

    `curtail_gain_sek` comes from not selling at negative prices, which needs no battery.
    `battery_gain_sek` is the additional gain from time-shifting energy, net of degradation cost.
    """
    price = F.col(PRICE)
    baseline_revenue = total(F.col("energy_kwh") * price)
    revenue_with_curtailment = total(F.col("energy_kwh") * clip_negative(price))
    net_revenue = total("revenue_sek") - total("discharge_kwh") * battery.wear_sek_kwh
    return schedule.groupBy(
        "site_id", day_of().alias("forecast_date"), "battery_kwh"
    ).agg(
        total("energy_kwh").alias("forecast_kwh"),
        total("discharge_kwh").alias("shifted_kwh"),
        baseline_revenue.alias("sell_all_sek"),
        (revenue_with_curtailment - baseline_revenue).alias("curtail_gain_sek"),
        (net_revenue - revenue_with_curtailment).alias("battery_gain_sek"),
    )


def _offer_struct(battery: BatteryConfig) -> Column:
    """Build a struct of a quarter-hour's charge and discharge limits and their prices per stored kWh."""
    price = F.col(PRICE)
    max_delta = F.when(price.isNull(), 0.0).otherwise(
        F.col("battery_kwh") * HOURS_PER_ROW / battery.hours_to_fill
    )
    return F.struct(
        "ts",
        "energy_kwh",
        PRICE,
        F.least(F.col("energy_kwh") * battery.efficiency, max_delta).alias("can_store"),
        (F.greatest(price, F.lit(0.0)) / battery.efficiency).alias("cost"),
        F.when(price > battery.wear_sek_kwh, max_delta)
        .otherwise(0.0)
        .alias("can_release"),
        F.coalesce(price - battery.wear_sek_kwh, F.lit(0.0)).alias("gain"),
    )


def _with_sales(flows: DataFrame) -> DataFrame:
    """Add each quarter-hour's curtailed and sold energy, revenue and `action`."""
    price = F.col(PRICE)
    surplus = F.expr("energy_kwh - charge_kwh")
    actions = (
        F.when(F.col(column) > TOLERANCE_KWH, action)
        for action, column in ACTION_COLUMNS.items()
    )
    return (
        flows.withColumn("curtailed_kwh", F.when(price < 0, surplus).otherwise(0.0))
        .withColumn(
            "sold_kwh", surplus - F.col("curtailed_kwh") + F.col("discharge_kwh")
        )
        .withColumn("revenue_sek", F.col("sold_kwh") * price)
        .withColumn("action", F.coalesce(*actions, F.lit("idle")))
    )
