"""Accuracy metrics for published forecasts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarcast.columns import (
    CONDITION,
    ELEVATION,
    INVERTER_KEY,
    POWER,
    PRICE,
    QUARTER_HOUR_KEY,
)
from solarcast.functions import metrics
from solarcast.functions.clock import (
    QUARTERS_PER_DAY,
    is_before_day,
    day_of,
    minutes_interval,
)
from solarcast.functions.energy import kwh, total, total_kwh
from solarcast.functions.sun import is_sun_up
from solarcast.operators.revisions import PRICE_KEY, current_prices, row_write_order

# A run forecasts tomorrow, and the latest complete day available to it is yesterday.
NAIVE_LAG_DAYS = 2


def _actual_and_forecast_columns() -> tuple[Column, Column]:
    return F.col(POWER), F.col("issued_w")


def forecast_pairs(
    forecasts: DataFrame, view: DataFrame, as_of: date, with_naive: bool = False
) -> DataFrame:
    """Pair the latest issued forecast with the latest measured power per inverter and past quarter-hour.

    `with_naive` adds `naive_w`, the power at the same time on the last complete day known at run time.
    The inputs are unioned and grouped, which deduplicates and joins them in a single shuffle.
    """
    unioned = forecasts.select(*QUARTER_HOUR_KEY, "entry_id", "issued_w").unionByName(
        view.select(
            *QUARTER_HOUR_KEY,
            row_write_order().alias("row_id"),
            POWER,
            ELEVATION,
            CONDITION,
        ),
        allowMissingColumns=True,
    )
    order_columns = {
        "issued_w": "entry_id",
        POWER: "row_id",
        ELEVATION: "row_id",
        CONDITION: "row_id",
    }
    if with_naive:
        lagged = view.select(
            *INVERTER_KEY,
            (F.col("ts") + minutes_interval(NAIVE_LAG_DAYS * 24 * 60)).alias("ts"),
            row_write_order().alias("naive_row_id"),
            F.col(POWER).alias("naive_w"),
        )
        unioned = unioned.unionByName(lagged, allowMissingColumns=True)
        order_columns["naive_w"] = "naive_row_id"
    return (
        unioned.where(is_before_day(as_of))
        .groupBy(*QUARTER_HOUR_KEY)
        .agg(
            *(
                F.max_by(name, order_column).alias(name)
                for name, order_column in order_columns.items()
            )
        )
        .dropna(subset=["issued_w", POWER])
    )


def compute_daily_metrics(pairs: DataFrame) -> DataFrame:
    """Compute error metrics and total forecast and measured kWh per site and day."""
    metric_inputs = _actual_and_forecast_columns()
    return pairs.groupBy("site_id", day_of().alias("forecast_date")).agg(
        F.count("*").alias("n_pairs"),
        metrics.bias(*metric_inputs).alias("bias"),
        metrics.mae(*metric_inputs).alias("mae"),
        metrics.mse(*metric_inputs).alias("mse"),
        metrics.r2(*metric_inputs).alias("r2"),
        total_kwh("issued_w").alias("forecast_kwh"),
        total_kwh(POWER).alias("measured_kwh"),
    )


def errors_by_condition_and_hour(pairs: DataFrame) -> DataFrame:
    """Aggregate daytime errors by weather condition and hour of day, with subtotals and a grand total."""
    metric_inputs = _actual_and_forecast_columns()
    grouping_levels = F.lit(["condition_hour", "condition", "hour", "total"])
    return (
        pairs.where(is_sun_up() & F.col(CONDITION).isNotNull())
        .withColumns({"condition_code": F.col(CONDITION), "hour_of_day": F.hour("ts")})
        .cube("condition_code", "hour_of_day")
        .agg(
            grouping_levels[F.grouping_id()].alias("level"),
            F.count("*").alias("n_pairs"),
            metrics.bias(*metric_inputs).alias("bias"),
            metrics.mae(*metric_inputs).alias("mae"),
        )
        .select("level", "condition_code", "hour_of_day", "n_pairs", "bias", "mae")
    )


def compute_skill_score(pairs: DataFrame) -> DataFrame:
    """Compute each site's skill score: the relative reduction in MAE compared with the naive forecast."""
    actual, forecast = _actual_and_forecast_columns()
    return (
        pairs.where("naive_w IS NOT NULL")
        .groupBy("site_id")
        .agg(
            F.count("*").alias("n_pairs"),
            metrics.mae(actual, forecast).alias("forecast_mae"),
            metrics.mae(actual, F.col("naive_w")).alias("naive_mae"),
        )
        .withColumn("skill", 1 - F.try_divide("forecast_mae", "naive_mae"))
    )


def detect_drift(
    pairs: DataFrame, recent_days: int = 3, earlier_days: int = 7, factor: float = 2.0
) -> DataFrame:
    """Flag each site and day whose recent MAE exceeds `factor` times the MAE of the preceding window.

    Drift is only flagged when both windows contain at least a day's worth of pairs.
    """
    actual, forecast = _actual_and_forecast_columns()
    daily_errors = pairs.groupBy("site_id", day_of().alias("forecast_date")).agg(
        F.count("*").alias("pairs"), F.sum(F.abs(forecast - actual)).alias("error")
    )
    site_window = Window.partitionBy("site_id").orderBy(F.unix_date("forecast_date"))
    recent_window = site_window.rangeBetween(1 - recent_days, 0)
    earlier_window = site_window.rangeBetween(
        1 - recent_days - earlier_days, -recent_days
    )
    rolling_errors = daily_errors.select(
        "site_id",
        "forecast_date",
        F.sum("pairs").over(recent_window).alias("recent_pairs"),
        F.coalesce(F.sum("pairs").over(earlier_window), F.lit(0)).alias(
            "earlier_pairs"
        ),
        (F.sum("error").over(recent_window) / F.sum("pairs").over(recent_window)).alias(
            "recent_mae"
        ),
        (
            F.sum("error").over(earlier_window) / F.sum("pairs").over(earlier_window)
        ).alias("earlier_mae"),
    )
    has_enough_pairs = F.least("recent_pairs", "earlier_pairs") >= QUARTERS_PER_DAY
    exceeds_threshold = F.col("recent_mae") - factor * F.col("earlier_mae") > 1e-9
    return rolling_errors.withColumn("drifted", has_enough_pairs & exceeds_threshold)


def compute_imbalance(area_pairs: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the imbalance per price area and day: gross kWh, kWh netted across sites, and the net value."""
    imbalance_kwh = kwh(POWER) - kwh("issued_w")
    return (
        area_pairs.groupBy(*PRICE_KEY)
        .agg(
            F.sum(F.abs(imbalance_kwh)).alias("gross"),
            F.sum(imbalance_kwh).alias("net"),
        )
        .join(current_prices(prices), list(PRICE_KEY), "left")
        .groupBy("price_area", day_of().alias("forecast_date"))
        .agg(
            F.sum("gross").alias("gross_kwh"),
            F.sum(F.abs("net")).alias("net_kwh"),
            total(F.col("net") * F.col(PRICE)).alias("value_sek"),
            F.count_if(F.col(PRICE).isNull()).alias("unpriced_quarters"),
        )
    )


def compute_error_quantiles(area_pairs: DataFrame) -> DataFrame:
    """Compute the approximate 5th, 50th and 95th error percentiles per price area and hour of day."""
    actual, forecast = _actual_and_forecast_columns()
    quantiles = {"p05_w": 0.05, "p50_w": 0.5, "p95_w": 0.95}
    return area_pairs.groupBy("price_area", F.hour("ts").alias("hour_of_day")).agg(
        F.count("*").alias("n_pairs"),
        *metrics.approx_quantiles(forecast - actual, quantiles),
    )
