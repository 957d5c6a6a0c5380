"""Validate every job against its reference SQL, brute-force implementation or property checks.

Jobs run on the sample tables, the synthetic fleet (with the stress-test Spark session), and that
fleet's view partitioned by day.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from itertools import product

import pytest

from solarcast import cli
from solarcast.plans.sql import load_sql
from solarcast.sources.inputs import VIEW_TABLE
from tests import properties
from tests.brute_force import BruteForce
from tests.comparison import (
    EXPECTED_SCHEMAS,
    assert_same_rows,
    assert_schema_and_key,
    connect,
)


def _requires_only_data_dir(job) -> bool:
    parameters = inspect.signature(job).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]


def _may_read_view(job: str) -> bool:
    return (
        hasattr(properties, job)
        or hasattr(BruteForce, job)
        or VIEW_TABLE in load_sql(job)
    )


JOBS = {name: job for name, job in cli.jobs().items() if _requires_only_data_dir(job)}
CASES = [
    *product(["made_up", "sample"], JOBS),
    *product(["by_day"], filter(_may_read_view, JOBS)),
]

get_brute_force = cache(BruteForce)


@pytest.fixture(scope="module")
def settings(spark, strained_spark, sample_dir, fleet_dir, partitioned_fleet_dir):
    return {
        "sample": (spark, sample_dir),
        "made_up": (strained_spark, fleet_dir),
        "by_day": (spark, partitioned_fleet_dir),
    }


@pytest.fixture(scope="module")
def results(request, settings):
    """Yield a future per selected test case. Jobs run concurrently because a small job only uses one core."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job"
    ]

    def run_job(job: str, data: str):
        return JOBS[job](*settings[data]).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {(case["job"], case["data"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "job"), CASES)
def test_job(job, data, settings, results):
    result = results[job, data].result()
    data_dir = settings[data][1]
    connection = connect(data_dir)
    brute_force = get_brute_force(data_dir)

    def run_sql(query: str):
        return connection.sql(query).to_arrow_table()

    assert result.num_rows or data == "sample"
    if job in EXPECTED_SCHEMAS:
        assert_schema_and_key(job, result)
    if hasattr(properties, job):
        getattr(properties, job)(result, run_sql, brute_force)
    elif hasattr(brute_force, job):
        assert_same_rows(result, brute_force(job), 1e-6)
    else:
        assert_same_rows(result, run_sql(load_sql(job)))
