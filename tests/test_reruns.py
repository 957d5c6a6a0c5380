"""Tests for the output tables of jobs that persist data, and for the CLI."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from solarcast import cli
from solarcast.operators.accuracy import forecast_pairs
from solarcast.plans import forecasts, quality, training
from solarcast.plans.sql import load_sql
from solarcast.sources.inputs import Inputs
from solarcast.sources.outputs import Outputs
from tests import made_up_fleet as fleet
from tests.comparison import assert_same_rows, connect

AS_OF_ARGS = ["--as-of", "2025-10-29"]


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path))


def count(outputs: Outputs, table_name: str) -> int:
    return outputs.table(table_name).read().count()


def test_training_and_prediction_record_skipped_sites_and_rows(
    spark, fleet_dir, outputs
):
    training.train_and_validate(spark, fleet_dir, outputs.root)
    untrained_df = outputs.table("untrained_sites").read().select("site_id", "n_train")
    assert dict(untrained_df.collect()) == {fleet.SHORT: 5, fleet.BRAND_NEW: 0}
    expected_incomplete = (
        connect(fleet_dir)
        .sql(load_sql("prepare_history"))
        .filter("NOT complete")
        .select("row_id")
    )
    incomplete_df = outputs.table("incomplete_rows").read().select("row_id")
    assert_same_rows(incomplete_df.toArrow(), expected_incomplete.to_arrow_table())

    model_paths = outputs.table("models").paths()
    failed_df = forecasts.apply_saved_models(spark, fleet_dir, outputs.root).where(
        "status <> 'ok'"
    )
    skip_reasons = dict(
        outputs.table("unpredicted_rows").read().select("row_id", "reason").collect()
    )
    assert skip_reasons == dict(failed_df.select("row_id", "status").collect())
    assert set(skip_reasons.values()) == {"no_model", "missing_feature"}
    assert outputs.table("models").paths() == model_paths


def test_inserted_measurements_without_row_id_are_scored(spark, fleet_dir):
    inputs = Inputs(spark, fleet_dir)
    as_of = date(2025, 10, 29)
    view_df = inputs.view().where(F.col("site_id") == fleet.CLEAN)
    merged_df = view_df.withColumn(
        "row_id", F.when(F.col("row_id") % 2 == 0, F.col("row_id"))
    )
    pair_dfs = (
        forecast_pairs(inputs.table("issued_forecasts"), df, as_of, with_naive=True)
        for df in (view_df, merged_df)
    )
    assert_same_rows(*(df.toArrow() for df in pair_dfs))


@pytest.mark.parametrize(
    ("job", "tables", "accounts_for"),
    [
        (quality.dedupe_quarters, ["unique_quarters", "discarded_rows"], "true"),
        (quality.validate_view_rows, ["valid_rows", "invalid_rows"], "true"),
        (quality.fill_power_gaps, ["repaired_history"], "ts < '2025-10-29'"),
        (
            training.prepare_history,
            ["features", "undated_rows"],
            "ts < '2025-10-29' OR ts IS NULL",
        ),
    ],
)
def test_each_row_is_written_to_exactly_one_table(
    spark, fleet_dir, outputs, job, tables, accounts_for
):
    job(spark, fleet_dir, outputs.root)
    actual = [
        row
        for name in tables
        for row in outputs.table(name).read().select("row_id").collect()
    ]
    expected = (
        Inputs(spark, fleet_dir).view().where(accounts_for).select("row_id").collect()
    )
    assert sorted(actual) == sorted(expected)


def test_cli_forwards_as_of_date_and_saves_result(fleet_dir, outputs, capsys):
    cli.main(
        [
            "energy_daily",
            "--input",
            fleet_dir,
            "--output",
            outputs.root,
            "--as-of",
            "2025-10-25",
        ]
    )
    expected = (
        connect(fleet_dir)
        .sql(load_sql("energy_daily", date(2025, 10, 25)))
        .to_arrow_table()
    )
    assert_same_rows(outputs.table("energy_daily").read().toArrow(), expected)
    assert "energy_kwh" in capsys.readouterr().out


def test_cli_help_and_docs_list_every_job():
    usage = cli.build_parser().format_help()
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert all(name in usage and f"`{name}`" in job_docs for name in cli.jobs())
