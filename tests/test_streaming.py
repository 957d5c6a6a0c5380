"""Test streaming jobs against mid-batch failures and duplicate input rows."""

from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from solarcast.plans import DEFAULT_AS_OF
from solarcast.plans.sql import load_sql
from solarcast.plans.steps import fit_scaled_lasso
from solarcast.plans.streams import (
    stream_day_ready,
    stream_energy_hourly,
    stream_forecast_error,
    stream_model_refresh,
)
from solarcast.sources.outputs import Outputs
from solarcast.streaming.dumps import DumpIngest
from solarcast.streaming.models import ModelRefresh, QuarterScoring
from solarcast.streaming.readings import HourlyEnergy, LatestReadings, LoggerSessions
from solarcast.streaming.replay import replay
from solarcast.streaming.weather import DayReadiness, ReadingsWithWeather
from tests.brute_force import BruteForce
from tests.comparison import assert_same_rows, connect
from tests.stopping import stop_before_write


@pytest.fixture(scope="module")
def landing_dir(fleet_dir, tmp_path_factory):
    """Write three files per table. Readings arrive newest first, with duplicates from all files in the last one."""
    root = tmp_path_factory.mktemp("landing")
    for name in ("quarter_readings", "weather_hourly", "solar_quarters", "dump_lines"):
        table = pq.read_table(f"{fleet_dir}/{name}.parquet")
        splits = np.array_split(np.arange(len(table)), 3)
        if name == "quarter_readings":
            splits[2] = np.r_[splits[2], : len(table) : 5]
            table = table.sort_by([("written_at", "descending")])
        (root / name).mkdir()
        for file_index, row_indices in enumerate(splits):
            pq.write_table(
                table.take(row_indices), root / name / f"{file_index}.parquet"
            )
    return str(root)


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path))


@pytest.fixture
def sql(fleet_dir):
    return lambda query: connect(fleet_dir).sql(query).to_arrow_table()


@pytest.fixture
def interrupted(landing_dir):
    """Return a runner that fails a job just before its second batch writes `table`, then restarts it."""

    def run_with_restart(job, table: str):
        with stop_before_write(table, after=1), pytest.raises(
            StreamingQueryException, match="stopped at"
        ):
            job.start(landing_dir, files_per_batch=1).awaitTermination()
        job.start(landing_dir, files_per_batch=1).awaitTermination()
        return job.result().toArrow()

    return run_with_restart


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (HourlyEnergy, "totals", "stream_energy_hourly"),
        (DayReadiness, "readiness", "stream_day_ready"),
        (LoggerSessions, "sessions", "stream_logger_sessions"),
        (ReadingsWithWeather, "joined", "stream_readings_weather"),
    ],
)
def test_batch_retry_is_idempotent(interrupted, outputs, sql, job, table, expected):
    assert_same_rows(interrupted(job(outputs), table), sql(load_sql(expected)))


def test_undated_readings_are_quarantined_exactly_once(interrupted, outputs, sql):
    job = LatestReadings(outputs)
    assert_same_rows(
        interrupted(job, "undated_readings"), sql(load_sql("stream_latest_readings"))
    )
    expected_undated = sql("SELECT DISTINCT * FROM quarter_readings WHERE ts IS NULL")
    assert_same_rows(job.undated.read().toArrow(), expected_undated)


def test_dump_lines_are_ingested_exactly_once(interrupted, outputs, sql):
    job = DumpIngest(outputs)
    expected_counts = sql(load_sql("stream_dump_ingest"))
    assert_same_rows(interrupted(job, "file_accounts"), expected_counts)
    assert job.accepted.read().count() == sum(expected_counts["ok_lines"].to_pylist())
    assert job.rejected.read().count() == sum(
        expected_counts["rejected_lines"].to_pylist()
    )


def test_view_rows_are_scored_or_quarantined_exactly_once(
    spark, interrupted, outputs, fleet_dir, sql
):
    outputs.save("models", fit_scaled_lasso(spark, fleet_dir))
    job = QuarterScoring(outputs, outputs.table("models"))
    interrupted(job, "unpredicted_rows")
    written_ids_df = (
        job.result().select("row_id").union(job.unpredicted.read().select("row_id"))
    )
    assert_same_rows(written_ids_df.toArrow(), sql("SELECT row_id FROM solar_quarters"))


def test_moments_accumulate_each_batch_exactly_once(interrupted, outputs, fleet_dir):
    models = interrupted(ModelRefresh(outputs, DEFAULT_AS_OF), "models")
    assert_same_rows(models, BruteForce(fleet_dir)("stream_model_refresh"), 1e-6)


def test_model_refresh_resumed_with_later_as_of_includes_deferred_rows(
    spark, fleet_dir, landing_dir, outputs
):
    stream_model_refresh(
        spark, fleet_dir, outputs.root, landing_dir, date(2025, 10, 26)
    )
    resumed_df = stream_model_refresh(
        spark, fleet_dir, outputs.root, landing_dir, DEFAULT_AS_OF
    )
    assert_same_rows(
        resumed_df.toArrow(), BruteForce(fleet_dir)("stream_model_refresh"), 1e-6
    )
    with pytest.raises(ValueError, match="learned from beyond"):
        stream_model_refresh(
            spark, fleet_dir, outputs.root, landing_dir, date(2025, 10, 25)
        )


def test_jobs_sharing_output_dir_track_progress_independently(
    spark, fleet_dir, landing_dir, outputs, sql
):
    for job in (stream_energy_hourly, stream_forecast_error, stream_day_ready):
        assert_same_rows(
            job(spark, fleet_dir, outputs.root, landing_dir).toArrow(),
            sql(load_sql(job.__name__)),
        )


@pytest.mark.parametrize("job", [LatestReadings, DayReadiness])
def test_write_amplification_is_sublinear_in_batch_count(
    spark, fleet_dir, tmp_path, job
):
    def count_rows_written(num_batches: int) -> int:
        replay(
            job(Outputs(spark, str(tmp_path / str(num_batches)))),
            fleet_dir,
            num_batches,
        )
        return sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob(f"{num_batches}/**/load=*/*/*.parquet")
        )

    assert count_rows_written(12) <= 2 * count_rows_written(3)


@pytest.mark.parametrize(
    ("job", "log"), [(HourlyEnergy, "totals"), (LoggerSessions, "sessions")]
)
def test_compaction_preserves_results(interrupted, outputs, sql, monkeypatch, job, log):
    monkeypatch.setattr("solarcast.streaming.logs.COMPACT_AT", 2)
    assert_same_rows(
        interrupted(job(outputs), log), sql(load_sql(f"stream_{job.name}"))
    )
    assert set(getattr(job(outputs), log).table.writes_per_day().values()) == {1}


def test_replay_runs_three_batches_and_rerun_is_noop(outputs, fleet_dir):
    job = DayReadiness(outputs)
    assert_same_rows(replay(job, fleet_dir).toArrow(), replay(job, fleet_dir).toArrow())
    assert job.readiness.table.has_batch(2) and not job.readiness.table.has_batch(3)
