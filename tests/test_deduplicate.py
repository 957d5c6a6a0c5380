"""Tests for deduplicating to one row per quarter-hour, on both normal and skewed days."""

from solarcast.columns import POWER
from solarcast.operators import repair
from solarcast.plans.sql import load_sql
from solarcast.scratch import stage
from solarcast.sources.inputs import Inputs
from tests.comparison import assert_same_rows, connect
from tests.traffic import count_operators_with_column, written_plans


def test_deduplicates_with_one_shuffle_when_duplicates_exceed_broadcast_threshold(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    ts_expr = (
        "timestamp_ntz '2025-10-01' + make_dt_interval(0, 0, int(id div 2 * 15)) AS ts"
    )
    quarters_df = session.range(4000).selectExpr(
        "id AS row_id", "1 AS site_id", "1 AS inverter_id", ts_expr, f"id AS {POWER}"
    )
    quarters_df = stage(quarters_df)
    with written_plans(session) as plans:
        deduplicated_df, duplicates_df = repair.deduplicate(quarters_df)
    assert count_operators_with_column(plans, "Exchange", "ts") == 1
    assert (
        deduplicated_df.where("copies = 2 AND conflicting AND row_id % 2 = 1").count()
        == duplicates_df.count()
        == 2000
    )


def test_skew_handling_does_not_change_results(spark, fleet_dir, monkeypatch):
    quarters_df = Inputs(spark, fleet_dir).view()
    _, expected_duplicates_df = repair.deduplicate(quarters_df)
    monkeypatch.setattr(repair, "CROWDED_DAY_ROWS", 96)
    deduplicated_df, duplicates_df = repair.deduplicate(quarters_df)
    assert_same_rows(
        deduplicated_df.toArrow(),
        connect(fleet_dir).sql(load_sql("dedupe_quarters")).to_arrow_table(),
    )
    assert_same_rows(duplicates_df.toArrow(), expected_duplicates_df.toArrow())
