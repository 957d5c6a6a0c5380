"""Tests for joining a large history to per-series tables."""

from solarcast.models.history import History, in_holdout
from solarcast.plans import DEFAULT_AS_OF
from solarcast.sources.inputs import Inputs
from tests.test_plans import get_formatted_plan
from tests.traffic import count_operators_with_column


def test_large_history_is_joined_with_one_shuffle_and_no_sort(
    strained_spark, fleet_dir
):
    history = History.of(Inputs(strained_spark, fleet_dir).past(DEFAULT_AS_OF))
    joined_df = history.joined(history.sizes.select("site_id")).where(in_holdout())
    plans = [get_formatted_plan(joined_df)]
    assert (
        count_operators_with_column(plans, "Exchange", "row_id"),
        count_operators_with_column(plans, "Sort", "row_id"),
    ) == (1, 0)
    assert joined_df.count() == history.rows.where(in_holdout()).count() > 0
