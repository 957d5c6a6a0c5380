"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from solarcast.operators import joins
from solarcast.session import build_session
from solarcast.sources.inputs import VIEW_TABLE, Inputs
from solarcast.sources.outputs import Outputs
from tests.made_up_fleet import write_fleet

pytest.register_assert_rewrite("tests.comparison", "tests.properties")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Return a local Spark session tuned for many short jobs on small datasets."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1"
        " -XX:ReservedCodeCacheSize=400m",
    }
    session = build_session("solarcast tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession):
    """Yield a session that exercises the large-data code paths on small datasets.

    Broadcast joins are disabled, keys with a few hundred rows are salted and every sort spans several
    partitions. The time zone has a half-hour offset and a DST gap at 02:00 on a day covered by the
    synthetic fleet data.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Australia/Adelaide")
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
        yield session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def fleet_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the synthetic fleet tables and return their directory."""
    data_dir = tmp_path_factory.mktemp("fleet")
    write_fleet(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def partitioned_fleet_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a synthetic fleet directory with a date-partitioned view that jobs read instead of the flat file."""
    data_dir = tmp_path_factory.mktemp("partitioned_fleet")
    write_fleet(data_dir)
    Outputs(spark, str(data_dir)).save_by_day(
        VIEW_TABLE, Inputs(spark, str(data_dir)).view()
    )
    return str(data_dir)
