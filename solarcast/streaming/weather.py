"""Streaming jobs that consume weather fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.columns import CLOUD, POWER, QUARTER_HOUR_KEY, TEMPERATURE
from solarcast.functions.clock import day_of, forecast_cutoff, hour_start
from solarcast.operators.joins import lookup_join
from solarcast.operators.revisions import FETCH_ORDER, HOUR_KEY, is_measurement
from solarcast.operators.weather import HOURS_PER_DAY, join_weather_as_of
from solarcast.scratch import COMPACT_PARQUET_OPTIONS, stage
from solarcast.sources.outputs import Outputs
from solarcast.streaming.job import StreamJob
from solarcast.streaming.logs import (
    MergeLog,
    UpsertLog,
    collect_distinct_hours,
    expand_to_full_days,
)

SITE_DAY_KEY = ("site_id", "weather_date")


def _get_first_arrivals(fetches: DataFrame) -> DataFrame:
    return fetches.groupBy(*SITE_DAY_KEY, "hour_ts").agg(
        F.min("fetched_at").alias("fetched_at")
    )


class DayReadiness(StreamJob):
    """Tracks when each site's cloud cover data becomes available.

    `arrivals` holds the first fetch time for each hour, and `readiness` the time each day became complete.
    """

    name = "day_ready"
    inputs = ("weather_hourly",)

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self.arrivals = MergeLog(
            self.outputs, "arrivals", "hour_ts", _get_first_arrivals
        )
        self.readiness = UpsertLog(self.outputs, "readiness", "weather_date")

    def process(self, df: DataFrame, batch_id: int) -> None:
        time_cols = {
            "hour_ts": hour_start("hour_ts"),
            "weather_date": day_of("hour_ts"),
        }
        fetches = df.dropna(subset=["hour_ts", CLOUD]).withColumns(time_cols)
        affected_keys = fetches.select(*SITE_DAY_KEY).distinct()
        hours = collect_distinct_hours(fetches, "hour_ts")
        self.arrivals.add(_get_first_arrivals(fetches), hours, batch_id)

        ready_at = F.when(F.count("*") == HOURS_PER_DAY, F.max("fetched_at"))
        is_on_time = F.col("ready_at") <= forecast_cutoff(F.col("weather_date"))
        readiness = (
            _get_first_arrivals(
                lookup_join(
                    self.arrivals.unmerged(expand_to_full_days(hours)),
                    affected_keys,
                    SITE_DAY_KEY,
                    "left_semi",
                )
            )
            .groupBy(*SITE_DAY_KEY)
            .agg(F.count("*").cast("int").alias("n_hours"), ready_at.alias("ready_at"))
            .withColumn("on_time", F.coalesce(is_on_time, F.lit(False)))
        )
        self.readiness.add(readiness, hours, batch_id)

    def result(self) -> DataFrame:
        return self.readiness.read()


class ReadingsWithWeather(StreamJob):
    """Maintains in `joined` an as-of join of each measurement to the weather known at its write time.

    Either side may arrive first. Weather is retained in `fetches`, and a stored measurement is rejoined
    when a late fetch arrives for its site and hour with `fetched_at <= written_at`.
    """

    name = "readings_weather"
    inputs = ("quarter_readings", "weather_hourly")
    values = [CLOUD, TEMPERATURE]

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self.fetches = MergeLog(self.outputs, "fetches", "hour_ts", lambda df: df)
        self.joined = UpsertLog(self.outputs, "joined", "ts", key=("reading_id",))

    def process(self, df: DataFrame, batch_id: int) -> None:
        is_fetch = F.col("hour_ts").isNotNull()
        hours = collect_distinct_hours(
            df.where(is_fetch | is_measurement()), F.coalesce("hour_ts", "ts")
        )
        fetches = df.where(is_fetch).select(*HOUR_KEY, *FETCH_ORDER, *self.values)
        self.fetches.add(fetches, hours, batch_id)

        readings = df.where(is_measurement()).select(
            "reading_id", *QUARTER_HOUR_KEY, POWER, "written_at"
        )
        if self.joined.table.exists():
            stored_df = self.joined.unmerged(hours).withColumn("hour_ts", hour_start())
            earliest_fetches = fetches.groupBy(*HOUR_KEY).agg(
                F.min("fetched_at").alias("fetched_at")
            )
            stale_df = lookup_join(stored_df, earliest_fetches, HOUR_KEY).where(
                "fetched_at <= written_at"
            )
            readings = readings.union(stale_df.select(*readings.columns))
        joined_df = join_weather_as_of(
            stage(readings, **COMPACT_PARQUET_OPTIONS),
            self.fetches.unmerged(hours),
            self.values,
        )
        self.joined.add(joined_df, hours, batch_id)

    def result(self) -> DataFrame:
        return self.joined.read().select(
            "reading_id", *QUARTER_HOUR_KEY, POWER, "weather_id", *self.values
        )
