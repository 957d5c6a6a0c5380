"""Test that operators stay correct and keep partitions balanced under data skew."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from solarcast.operators.joins import estimate_size_bytes, is_broadcastable, lookup_join
from solarcast.operators.nearest import find_nearest_donors
from solarcast.operators.ranking import sort_into_blocks, with_position
from solarcast.scratch import stage
from tests.comparison import assert_same_rows

NUM_ROWS = 9000


@pytest.fixture
def skewed(strained_spark):
    """Return a DataFrame in which 75% of the rows share the same site ID and timestamp."""
    return strained_spark.range(NUM_ROWS).selectExpr(
        "id AS row_id",
        "if(id % 4 > 0, 7, id % 101) AS site_id",
        "if(id % 4 > 0, 0, hash(id) % 50) AS ts",
    )


def get_max_partition_share(df, partition_col) -> float:
    return (
        df.withColumn("part", partition_col)
        .groupBy("part")
        .count()
        .select(F.max("count"))
        .first()[0]
        / NUM_ROWS
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, how):
    df = skewed.withColumn("site_id", F.nullif("site_id", F.lit(3)))
    lookup_df = skewed.sparkSession.range(90).selectExpr(
        "id % 60 AS site_id", "id AS value"
    )
    assert not is_broadcastable(lookup_df)
    salted_df = lookup_join(df, lookup_df, ["site_id"], how)
    expected_df = df.join(lookup_df, "site_id", how)
    assert_same_rows(salted_df.toArrow(), expected_df.toArrow())


def test_many_rows_in_small_files_are_not_broadcast(spark):
    df = stage(spark.range(2_000_000).selectExpr("id div 1000 AS site_id"))
    assert 100_000 > estimate_size_bytes(df) and not is_broadcastable(df)
    assert is_broadcastable(stage(spark.range(1000)))


@pytest.mark.parametrize(
    "wide", ["repeat('x', 20000)", "map(1, struct(array_repeat(array(0D, 0D), 1000)))"]
)
def test_few_wide_rows_in_small_files_are_not_broadcast(spark, wide):
    df = stage(spark.range(0, 1000, 1, 1).selectExpr(f"{wide} AS value"))
    assert 500_000 > estimate_size_bytes(df) and not is_broadcastable(df)


def test_salted_join_spreads_hot_key_across_partitions(skewed):
    joined_df = lookup_join(
        skewed, skewed.sparkSession.range(101).toDF("site_id"), ["site_id"]
    )
    assert get_max_partition_share(joined_df, F.spark_partition_id()) < 0.6


def test_salt_is_stable_under_floating_point_rounding(skewed):
    lookup_df = skewed.sparkSession.range(101).toDF("site_id")

    def get_partition_ids(total: float):
        df = skewed.select(
            "site_id", F.col("row_id").alias("quarter"), F.lit(total).alias("total")
        )
        return (
            lookup_join(df, lookup_df, ["site_id"])
            .select("quarter", F.spark_partition_id())
            .toArrow()
        )

    assert_same_rows(
        get_partition_ids(0.1 + 0.2 + 0.3), get_partition_ids(0.3 + 0.2 + 0.1)
    )


def test_positions_match_window_row_number(skewed):
    site_window = Window.partitionBy("site_id")
    position_cols = {
        "position": F.row_number().over(site_window.orderBy("ts", "row_id")) - 1
    }
    expected_df = skewed.withColumns(
        position_cols | {"group_rows": F.count("*").over(site_window)}
    )
    assert_same_rows(
        with_position(skewed, ["site_id"], ["ts", "row_id"]).toArrow(),
        expected_df.toArrow(),
    )


def test_sort_splits_duplicate_keys_across_blocks(skewed):
    assert (
        get_max_partition_share(
            sort_into_blocks(skewed, ["site_id", "ts", "row_id"]), F.col("block")
        )
        < 0.45
    )


def test_nearest_donors_handles_dense_clusters_pole_and_antimeridian(spark):
    rng = np.random.default_rng(3)
    clusters = [
        ((59, 18), 0.01, 900),
        ((59.4, 18), 0.8, 400),
        ((90, 0), (0.3, 90), 100),
        ((0, 180), 2, 60),
    ]
    points = np.vstack(
        [rng.normal(center, stddev, (size, 2)) for center, stddev, size in clusters]
    ).round(3)
    latitude, longitude = points.T
    sites = pd.DataFrame(
        {"latitude": latitude.clip(max=90), "longitude": (longitude + 180) % 360 - 180}
    )
    sites["site_id"] = rng.permutation(len(sites))
    recipients = sites[sites.site_id % 3 == 0]
    donors = sites[sites.site_id % 3 > 0].sort_values("site_id")

    lat, lon = (
        np.radians(recipients[[name]].to_numpy()) for name in ("latitude", "longitude")
    )
    donor_lat = np.radians(donors.latitude.to_numpy())
    donor_lon = np.radians(donors.longitude.to_numpy())
    lon_term = np.cos(lat) * np.cos(donor_lat) * np.sin((donor_lon - lon) / 2) ** 2
    distances = (
        2 * 6371 * np.arcsin(np.sqrt(np.sin((donor_lat - lat) / 2) ** 2 + lon_term))
    )
    expected = recipients[["site_id"]].assign(
        donor_site_id=donors.site_id.to_numpy()[distances.round(6).argmin(1)],
        distance_km=distances.min(1),
    )
    assert (expected.distance_km > 100).any()

    actual_df = find_nearest_donors(
        spark.createDataFrame(recipients), spark.createDataFrame(donors), 100
    )
    assert_same_rows(actual_df.toArrow(), expected[expected.distance_km <= 100], 1e-6)
