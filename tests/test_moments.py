"""Tests for computing moments without a precomputed origin."""

import numpy as np

from solarcast.columns import POWER
from solarcast.models.moments import compute_moments, aggregate_moments
from solarcast.plans import DEFAULT_AS_OF
from solarcast.sources.inputs import Inputs
from solarcast.sources.outputs import Outputs
from solarcast.streaming.models import ModelRefresh
from tests.traffic import count_operators_with_column, written_plans


def test_model_refresh_shuffles_aggregates_not_raw_readings(strained_spark, fleet_dir):
    with written_plans(strained_spark) as plans:
        ModelRefresh(Outputs(strained_spark), DEFAULT_AS_OF).process(
            Inputs(strained_spark, fleet_dir).view(), 0
        )
    assert count_operators_with_column(plans, "Exchange", "site_id") > 0
    assert count_operators_with_column(plans, "Exchange", POWER) == 0


def test_moments_are_precise_for_large_offsets_and_exact_for_constants(spark):
    columns = ["far", "constant", "plain"]
    df = spark.range(3000).selectExpr(
        "1 AS site_id", "1e6 + id % 7 / 10 AS far", "0.1D AS constant", "id AS plain"
    )
    actual = compute_moments(df, ["site_id"], columns).first()
    expected = aggregate_moments(
        df.selectExpr("*", "array(1e6, 0.1D, 0D) AS origin"), ["site_id"], columns
    ).first()
    assert actual.origin == expected.origin
    np.testing.assert_allclose(actual.sums, expected.sums, rtol=1e-7, atol=0)
