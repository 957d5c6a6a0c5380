"""Tests for shuffle behavior when replaying the view and scoring its rows."""

from solarcast.columns import AZIMUTH, PRESSURE
from solarcast.plans.steps import fit_scaled_lasso
from solarcast.sources.inputs import Inputs
from solarcast.sources.outputs import Outputs
from solarcast.streaming.job import StreamJob
from solarcast.streaming.models import QuarterScoring
from solarcast.streaming.replay import replay
from tests.comparison import assert_same_rows
from tests.traffic import count_operators_with_column, written_plans


class Copy(StreamJob):
    name = "copy"
    inputs = ("solar_quarters",)

    def process(self, batch_df, batch_id):
        self.outputs.table("rows").append(
            batch_df.selectExpr("*", f"{batch_id} AS batch"), batch_id
        )

    def result(self):
        return self.outputs.table("rows").read()


def test_replay_delivers_each_row_once_without_shuffle(spark, partitioned_fleet_dir):
    with written_plans(spark) as plans:
        copied_df = replay(Copy(Outputs(spark)), partitioned_fleet_dir)
    assert count_operators_with_column(plans, "Exchange", "row_id") == 0
    assert_same_rows(
        copied_df.drop("batch").toArrow(),
        Inputs(spark, partitioned_fleet_dir).view().toArrow(),
        0,
    )
    batch_sizes = [row["count"] for row in copied_df.groupBy("batch").count().collect()]
    assert len(batch_sizes) == 3 and max(batch_sizes) < 1.05 * min(batch_sizes)


def test_scoring_shuffles_only_required_columns(strained_spark, fleet_dir):
    outputs = Outputs(strained_spark)
    outputs.save("models", fit_scaled_lasso(strained_spark, fleet_dir))
    with written_plans(strained_spark) as plans:
        QuarterScoring(outputs, outputs.table("models")).process(
            Inputs(strained_spark, fleet_dir).view(), 0
        )
    scoring_plans = [plan for plan in plans if "predicted_w" in plan]
    assert (
        count_operators_with_column(scoring_plans, "Exchange", AZIMUTH),
        count_operators_with_column(scoring_plans, "Exchange", PRESSURE),
    ) == (1, 0)
