"""Tests for the data shuffled when comparing a micro-batch of measurements with issued forecasts."""

from solarcast.sources.inputs import Inputs
from solarcast.sources.outputs import Outputs
from solarcast.streaming.readings import ForecastError
from tests.traffic import count_operators_with_column, written_plans


def test_issued_forecasts_are_aggregated_before_shuffle(strained_spark, fleet_dir):
    inputs = Inputs(strained_spark, fleet_dir)
    job = ForecastError(Outputs(strained_spark), inputs.table("issued_forecasts"))
    with written_plans(strained_spark) as plans:
        job.process(inputs.table("quarter_readings"), 0)
    assert count_operators_with_column(plans, "Exchange", "entry_id") == 0
    assert not job.result().isEmpty()
