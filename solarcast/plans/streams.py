"""Streaming jobs that process all available input, update their tables and return the current result.

With `landing_dir`, a job ingests the files that have arrived there since its last run. Otherwise it
replays the stored input tables, with one restart partway through. The two modes must not share an
output directory. To run continuously, instantiate the job's class and call its `start` method.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from solarcast.models.history import History
from solarcast.models.tuning import tune
from solarcast.plans import DEFAULT_AS_OF
from solarcast.plans.training import MODELS_TABLE
from solarcast.sources.inputs import Inputs
from solarcast.sources.outputs import Outputs
from solarcast.streaming.dumps import DumpIngest
from solarcast.streaming.job import StreamJob
from solarcast.streaming.models import ModelRefresh, QuarterScoring
from solarcast.streaming.readings import (
    ForecastError,
    HourlyEnergy,
    LatestReadings,
    LoggerSessions,
)
from solarcast.streaming.replay import replay
from solarcast.streaming.weather import DayReadiness, ReadingsWithWeather


def _run_available_now(
    job: StreamJob, data_dir: str, landing_dir: str | None
) -> DataFrame:
    if landing_dir is None:
        return replay(job, data_dir)
    job.start(landing_dir).awaitTermination()
    return job.result()


def stream_latest_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Maintain the latest reading per quarter-hour as placeholders, measurements and corrections arrive."""
    return _run_available_now(
        LatestReadings(Outputs(spark, output_dir)), data_dir, landing_dir
    )


def stream_energy_hourly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Maintain measured kWh per site and hour, including late-arriving and corrected measurements."""
    return _run_available_now(
        HourlyEnergy(Outputs(spark, output_dir)), data_dir, landing_dir
    )


def stream_forecast_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Track the intraday error between measured production and the published forecast."""
    forecasts = Inputs(spark, data_dir).table("issued_forecasts")
    return _run_available_now(
        ForecastError(Outputs(spark, output_dir), forecasts), data_dir, landing_dir
    )


def stream_logger_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Sessionize each logger's activity so that reporting gaps are detected early."""
    return _run_available_now(
        LoggerSessions(Outputs(spark, output_dir)), data_dir, landing_dir
    )


def stream_day_ready(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Signal when a site's weather data for a day is complete, so that its forecast can start."""
    return _run_available_now(
        DayReadiness(Outputs(spark, output_dir)), data_dir, landing_dir
    )


def stream_readings_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Join each measurement to the latest weather fetch as of the time the measurement was written."""
    return _run_available_now(
        ReadingsWithWeather(Outputs(spark, output_dir)), data_dir, landing_dir
    )


def stream_score_quarters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Score view rows as they arrive, first training the per-site models if none are saved."""
    outputs = Outputs(spark, output_dir)
    models_table = outputs.table(MODELS_TABLE)
    if not models_table.exists():
        models_table.replace(tune(History.of(Inputs(spark, data_dir).past(as_of))))
    return _run_available_now(
        QuarterScoring(outputs, models_table), data_dir, landing_dir
    )


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally update each site's Lasso model as history arrives, without rereading earlier rows."""
    return _run_available_now(
        ModelRefresh(Outputs(spark, output_dir), as_of), data_dir, landing_dir
    )


def stream_dump_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest each text dump line into a typed table exactly once, and report the outcome for every file."""
    return _run_available_now(
        DumpIngest(Outputs(spark, output_dir)), data_dir, landing_dir
    )
