"""Tests for input readers, output tables, the report store, CSV export and scratch storage."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import NumberFormatException, SparkRuntimeException
from pyspark.sql import functions as F

from solarcast.operators.days import to_report_rows, with_features
from solarcast.scratch import compact_partitions, scratch_scope, get_shared_root, stage
from solarcast.sources.inputs import Inputs
from solarcast.sources.outputs import Outputs
from solarcast.sources.reports import ACTUALS_KIND, FORECAST_KIND, ReportStore
from solarcast.sources.schemas import VIEW_SCHEMA, SchemaError, conform_to_schema
from solarcast.sources.spreadsheet import FIELDS, read_csv, write_csv
from solarcast.sources.tables import Table
from tests.made_up_fleet import write_table

MONDAY = date(2025, 10, 27)
TUESDAY = date(2025, 10, 28)


@pytest.fixture
def rows_of(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "row_id bigint, site_id bigint, report_date date"
    )


@pytest.fixture
def table(spark, tmp_path, rows_of):
    table = Table(spark, str(tmp_path), "report_date")
    table.replace(rows_of((1, 1, MONDAY), (2, 1, TUESDAY), (3, 1, None)))
    return table


def ids(df) -> list[int]:
    return sorted(row.row_id for row in df.collect())


def test_missing_column_raises_schema_error(spark, fleet_dir, tmp_path):
    Inputs(spark, fleet_dir).view().drop("is_daylight").write.parquet(
        f"{tmp_path}/solar_quarters.parquet"
    )
    with pytest.raises(SchemaError, match="is_daylight"):
        Inputs(spark, str(tmp_path)).view()


def test_malformed_timestamps_become_null_and_malformed_numbers_raise(spark):
    strings_df = spark.range(1).select(
        *(F.lit("1").alias(name) for name in VIEW_SCHEMA.names)
    )
    row = conform_to_schema(
        strings_df.withColumn("ts", F.lit("junk")), VIEW_SCHEMA, "view"
    ).first()
    assert (row.ts, row.pv_power_w_avg) == (None, 1.0)
    with pytest.raises(NumberFormatException):
        conform_to_schema(
            strings_df.withColumn("pv_power_w_avg", F.lit("junk")), VIEW_SCHEMA, "view"
        ).first()


def test_day_partitioned_view_uses_partition_pruning(spark, fleet_dir, tmp_path):
    unpartitioned_inputs = Inputs(spark, fleet_dir)
    Outputs(spark, str(tmp_path)).save_by_day(
        "solar_quarters", unpartitioned_inputs.view()
    )
    monday_df = Inputs(spark, str(tmp_path)).day(MONDAY)
    assert ids(monday_df) == ids(unpartitioned_inputs.day(MONDAY))
    assert (
        "PartitionFilters: [isnotnull(day"
        in monday_df._jdf.queryExecution().executedPlan().toString()
    )


def test_replace_days_preserves_other_partitions(table, rows_of):
    table.replace_days(rows_of((4, 1, MONDAY)), [MONDAY])
    assert (ids(table.read()), ids(table.read([TUESDAY]))) == ([2, 3, 4], [2])
    table.replace_days(rows_of(), [TUESDAY])
    assert (table.days(), ids(table.read([TUESDAY]))) == ([MONDAY], [])


def test_replace_days_rejects_rows_outside_target_partitions(table, rows_of):
    with pytest.raises(ValueError, match="beyond the days"):
        table.replace_days(rows_of((4, 1, TUESDAY)), [MONDAY])
    assert ids(table.read()) == [1, 2, 3]


def test_table_can_be_overwritten_from_its_own_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.where("row_id > 1"))
    assert (ids(snapshot_df), ids(table.read())) == ([1, 2, 3], [2, 3])
    assert len(table.unused_paths()) == 1


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.replace(
            table.read().withColumn("site_id", F.raise_error("lost").cast("long"))
        )
    assert ids(table.read()) == [1, 2, 3]


def test_append_is_idempotent_per_batch_id(table, rows_of):
    for batch_id in (0, 0, 1, 2, 2, 3):
        table.append(rows_of((10 + batch_id, 1, MONDAY)), batch_id)
    with pytest.raises(RuntimeError, match="lost its progress"):
        table.append(rows_of((11, 1, MONDAY)), 1)
    assert ids(table.read()) == [1, 2, 3, 10, 11, 12, 13]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_publish_overwrites_only_report_with_same_site_and_name(
    spark, tmp_path, rows_of
):
    store = ReportStore(spark, str(tmp_path / "reports"))
    store.publish(
        FORECAST_KIND,
        rows_of((1, 1, MONDAY), (2, 1, MONDAY), (3, 2, MONDAY), (4, 1, TUESDAY)),
    )
    store.publish(ACTUALS_KIND, rows_of((5, 1, MONDAY)), [MONDAY])
    assert ids(store.publish(FORECAST_KIND, rows_of((6, 1, MONDAY)), [MONDAY])) == [6]
    assert {row.row_id: row.report_name for row in store.read().collect()} == {
        3: "Prediction_2025-10-27",
        4: "Prediction_2025-10-28",
        5: "Utfall_2025-10-27",
        6: "Prediction_2025-10-27",
    }


def test_csv_files_have_headers_and_are_sorted_by_site_and_time(
    strained_spark, fleet_dir, tmp_path
):
    write_csv(
        to_report_rows(Inputs(strained_spark, fleet_dir).day(MONDAY)), str(tmp_path)
    )
    lines_per_file = [
        file.read_text().splitlines() for file in sorted(tmp_path.glob("*/*.csv"))
    ]
    assert len(lines_per_file) > 1 and all(
        lines[0].split(";") == list(FIELDS) for lines in lines_per_file
    )
    sort_keys = [
        (int(line.split(";")[0]), line.split(";")[1])
        for lines in lines_per_file
        for line in lines[1:]
    ]
    assert sort_keys == sorted(sort_keys)


def test_csv_export_overwrites_previous_export(spark, fleet_dir, tmp_path):
    row = {
        "site_id": 4,
        "ts": datetime(2025, 10, 27, 0, 0, 1, 900000),
        "pv_power_w_avg": 1.5,
    }
    write_table(tmp_path, "solar_quarters", [row | {"is_daylight": 1}])
    for source_dir in (fleet_dir, str(tmp_path)):
        write_csv(
            to_report_rows(with_features(Inputs(spark, source_dir).view())),
            f"{tmp_path}/csv",
        )
    assert [row.line for row in read_csv(spark, f"{tmp_path}/csv").collect()] == [
        "4;2025-10-27 00:00:01;1,5;;;;;;;;;1"
    ]


def test_compact_partitions_avoids_small_files(spark):
    sparse_df = spark.range(0, 2000, numPartitions=20).where("id % 100 = 0")
    assert (
        len(stage(sparse_df).inputFiles()),
        len(stage(compact_partitions(sparse_df)).inputFiles()),
    ) == (20, 1)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = stage(spark.range(3))
    with scratch_scope(spark):
        scoped_path = Path(
            stage(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_path.exists()
    assert not scoped_path.exists() and unscoped_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "/shared"}
    assert (
        get_shared_root(SimpleNamespace(conf=conf, sparkContext=spark_context))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
