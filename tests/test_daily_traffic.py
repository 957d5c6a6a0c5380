"""Tests for the data that the daily report jobs copy and shuffle."""

from solarcast.models.history import History
from solarcast.plans import DEFAULT_AS_OF
from solarcast.sources.inputs import Inputs
from tests.test_plans import get_formatted_plan
from tests.traffic import count_operators_with_column


def test_sorted_history_is_repartitioned_without_shuffling_row_ids(
    strained_spark, fleet_dir
):
    with History.of(
        Inputs(strained_spark, fleet_dir).past(DEFAULT_AS_OF)
    ).for_several_passes() as history:
        plans = [get_formatted_plan(history.rows)]
    assert count_operators_with_column(plans, "Exchange", "slot") > 0
    assert count_operators_with_column(plans, "Exchange", "row_id") == 0
