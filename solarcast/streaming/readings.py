"""Streaming jobs that consume logger readings."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.columns import DAYLIGHT, INVERTER_KEY, POWER, QUARTER_HOUR_KEY
from solarcast.functions.clock import day_of, day_of_hour, hour_start, is_on_any_day
from solarcast.functions.energy import total_kwh
from solarcast.operators import loggers
from solarcast.operators.joins import is_broadcastable, lookup_join
from solarcast.operators.revisions import (
    HOUR_KEY,
    get_latest_forecasts,
    current_measurements,
    current_readings,
    is_measurement,
)
from solarcast.sources.outputs import Outputs
from solarcast.streaming.job import StreamJob
from solarcast.streaming.logs import (
    MergeLog,
    UpsertLog,
    collect_distinct_hours,
    expand_to_full_days,
)


class LatestReadings(StreamJob):
    """Maintains the latest reading per quarter-hour in `latest_readings`; null `ts` rows go to `undated_readings`."""

    name = "latest_readings"
    inputs = ("quarter_readings",)

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self.latest = MergeLog(self.outputs, "latest_readings", "ts", current_readings)
        self.undated = MergeLog(
            self.outputs, "undated_readings", "written_at", lambda df: df.distinct()
        )

    def process(self, df: DataFrame, batch_id: int) -> None:
        self.latest.add(current_readings(df), collect_distinct_hours(df), batch_id)
        undated_df = df.where("ts IS NULL").distinct()
        self.undated.add(
            undated_df, collect_distinct_hours(undated_df, "written_at"), batch_id
        )

    def result(self) -> DataFrame:
        value_cols = (
            "reading_id",
            POWER,
            DAYLIGHT,
            "written_at",
            is_measurement().alias("measured"),
        )
        return self.latest.read().select(*QUARTER_HOUR_KEY, *value_cols)


class MeasuredHours(StreamJob):
    """Base class for jobs that append to `measurements` and maintain `totals` per site and hour.

    Totals use the latest measurement per quarter-hour. Each affected hour is fully recomputed, so a
    correction replaces the earlier value.
    """

    inputs = ("quarter_readings",)

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self.measurements = MergeLog(
            self.outputs, "measurements", "ts", current_measurements
        )
        self.totals = UpsertLog(self.outputs, "totals", "hour_ts")

    @abstractmethod
    def update_totals(
        self,
        latest_df: DataFrame,
        affected_keys: DataFrame,
        hours: list[int],
        batch_id: int,
    ) -> None:
        """Upsert totals from `latest_df`, which holds all latest measurements for the site-hours in `affected_keys`."""

    def process(self, df: DataFrame, batch_id: int) -> None:
        measurements = (
            df.where(is_measurement())
            .drop(DAYLIGHT)
            .withColumn("hour_ts", hour_start())
        )
        affected_keys = measurements.select(*HOUR_KEY).distinct()
        hours = collect_distinct_hours(measurements)
        self.measurements.add(measurements, hours, batch_id)
        affected_df = lookup_join(
            self.measurements.unmerged(hours), affected_keys, HOUR_KEY, "left_semi"
        )
        self.update_totals(
            current_measurements(affected_df), affected_keys, hours, batch_id
        )


class HourlyEnergy(MeasuredHours):
    """Aggregates measured energy (kWh) per site and clock hour."""

    name = "energy_hourly"

    def update_totals(
        self,
        latest_df: DataFrame,
        affected_keys: DataFrame,
        hours: list[int],
        batch_id: int,
    ) -> None:
        agg_exprs = F.count("*").alias("n_quarters"), total_kwh(POWER).alias(
            "energy_kwh"
        )
        self.totals.add(latest_df.groupBy(*HOUR_KEY).agg(*agg_exprs), hours, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class ForecastError(MeasuredHours):
    """Maintains the running error of the issued forecasts against measurements, per site and day, in `comparison`."""

    name = "forecast_error"

    def __init__(self, outputs: Outputs, issued_forecasts: DataFrame):
        super().__init__(outputs)
        self.issued = issued_forecasts
        self.comparison = UpsertLog(self.outputs, "comparison", "forecast_date")

    def update_totals(
        self,
        latest_df: DataFrame,
        affected_keys: DataFrame,
        hours: list[int],
        batch_id: int,
    ) -> None:
        issued_df = self.issued.where(
            is_on_any_day(set(map(day_of_hour, hours)))
        ).withColumn("hour_ts", hour_start())
        # The inner join below drops unaffected hours anyway, so only prefilter when it needs no shuffle.
        if is_broadcastable(affected_keys):
            issued_df = issued_df.join(
                F.broadcast(affected_keys), list(HOUR_KEY), "left_semi"
            )
        forecasts = get_latest_forecasts(issued_df).dropna()
        hourly_totals = (
            latest_df.join(forecasts, list(QUARTER_HOUR_KEY))
            .groupBy(*HOUR_KEY, day_of().alias("forecast_date"))
            .agg(
                F.count("*").alias("n_pairs"),
                F.max("ts").alias("last_ts"),
                F.sum(F.abs(F.col("issued_w") - F.col(POWER))).alias("error"),
                total_kwh("issued_w").alias("forecast_kwh"),
                total_kwh(POWER).alias("measured_kwh"),
            )
        )
        self.totals.add(hourly_totals, hours, batch_id)

        site_days = affected_keys.select(
            "site_id", day_of("hour_ts").alias("forecast_date")
        ).distinct()
        affected_totals = lookup_join(
            self.totals.unmerged(expand_to_full_days(hours)),
            site_days,
            site_days.columns,
            "left_semi",
        )
        daily_totals = (
            self.totals.merge(affected_totals)
            .groupBy(*site_days.columns)
            .agg(
                F.sum("n_pairs").alias("n_pairs"),
                F.max("last_ts").alias("last_ts"),
                (F.sum("error") / F.sum("n_pairs")).alias("mae"),
                F.sum("forecast_kwh").alias("forecast_kwh"),
                F.sum("measured_kwh").alias("measured_kwh"),
            )
        )
        self.comparison.add(daily_totals, hours, batch_id)

    def result(self) -> DataFrame:
        return self.comparison.read()


class LoggerSessions(StreamJob):
    """Sessionizes each logger's measurements into `sessions`.

    Each batch appends sessions for its own measurements, and adjacent sessions are merged on read, so a
    late measurement can extend a session or bridge two. `seen_readings` records each measurement's id and
    the batch it first arrived in, to deduplicate redeliveries.
    """

    name = "logger_sessions"
    inputs = ("quarter_readings",)

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self.seen = MergeLog(self.outputs, "seen_readings", "written_at", lambda df: df)
        self.sessions = MergeLog(
            self.outputs, "sessions", "first_ts", loggers.merge_sessions
        )

    def process(self, df: DataFrame, batch_id: int) -> None:
        measurements = df.where(is_measurement()).select(
            "reading_id", *INVERTER_KEY, "written_at"
        )
        hours = collect_distinct_hours(measurements, "written_at")
        new_df = measurements.distinct()
        if self.seen.table.exists():
            new_df = new_df.join(
                self.seen.unmerged(hours).hint("merge"), "reading_id", "left_anti"
            )
        self.seen.add(
            new_df.withColumn("batch", F.lit(batch_id).cast("long")), hours, batch_id
        )
        point_sessions = loggers.to_point_sessions(
            self.seen.unmerged(hours).where(F.col("batch") == batch_id)
        )
        self.sessions.add(loggers.merge_sessions(point_sessions), hours, batch_id)

    def result(self) -> DataFrame:
        return loggers.with_session_gaps(self.sessions.read())
