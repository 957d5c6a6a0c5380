"""Physical plan tests: predicate pushdown, column pruning, and placement of shuffles and Python UDFs."""

import re

import pytest

from solarcast.models import fitting
from solarcast.models.history import History
from solarcast.plans import DEFAULT_AS_OF, accuracy, production, quality, steps
from solarcast.sources.inputs import Inputs


def get_formatted_plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", get_formatted_plan(df), re.MULTILINE)


def test_day_filter_is_pushed_down_to_scan(spark, fleet_dir):
    pushed_filters = re.search(
        r"PushedFilters: (.*)", get_formatted_plan(steps.filter_day(spark, fleet_dir))
    )[1]
    assert (
        "GreaterThanOrEqual(ts,2025-10-29T00:00), LessThan(ts,2025-10-30T00:00)"
        in pushed_filters
    )


def test_unused_columns_are_pruned(spark, fleet_dir):
    read_schema = re.search(
        r"ReadSchema: (.*)",
        get_formatted_plan(production.production_value(spark, fleet_dir)),
    )[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "site_id",
        "ts",
        "pv_power_w_avg",
        "price_sek_kwh",
    ]


def test_partial_deduplication_runs_before_shuffle(spark, fleet_dir):
    operators = get_plan_operators(quality.daytime_outages(spark, fleet_dir))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "job", [quality.reading_gaps, quality.day_completeness, accuracy.accuracy_drift]
)
def test_windows_run_after_aggregation(spark, fleet_dir, job):
    operators = get_plan_operators(job(spark, fleet_dir))
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Window")
    )


def test_python_udf_runs_after_aggregation(spark, fleet_dir):
    operators = get_plan_operators(
        fitting.fit_fixed_alpha(
            History.of(Inputs(spark, fleet_dir).past(DEFAULT_AS_OF))
        )
    )
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("ArrowEvalPython")
    )


def test_large_cached_history_is_not_reshuffled(strained_spark, fleet_dir):
    with History.of(
        Inputs(strained_spark, fleet_dir).past(DEFAULT_AS_OF)
    ).for_several_passes() as history:
        history.rows.count()
        plan = get_formatted_plan(history.joined(history.sizes.select("site_id")))
    assert "InMemoryTableScan" in plan and "Broadcast" not in plan
    assert not re.search(
        r"Input.*slot.*\nArguments: hashpartitioning.*ENSURE_REQUIREMENTS", plan
    )
    assert not history.complete_rows.is_cached
