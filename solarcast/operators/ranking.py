"""Exact row numbers within groups of any size.

A window function sorts each group in a single task, which fails on skewed data such as a solar park
with a third of the rows. This module instead range-partitions the rows into evenly sized blocks,
regardless of group boundaries. A row's position is its sequential id in the block (`slot`) plus an
offset derived from the per-block row counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarcast.operators.joins import hint_shuffle_hash
from solarcast.operators.shuffles import sort_by_range
from solarcast.scratch import COMPACT_PARQUET_OPTIONS, stage


def sort_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort by `order_by` and add the partition id (`block`) and an increasing row id (`slot`).

    Slots are consecutive within a block. The result is staged because range boundaries are sampled,
    and all downstream steps and retries must see the same ones.
    """
    id_cols = {"block": F.spark_partition_id(), "slot": F.monotonically_increasing_id()}
    return stage(
        sort_by_range(df, order_by).withColumns(id_cols), **COMPACT_PARQUET_OPTIONS
    )


def compute_block_offsets(
    sorted_rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    stands_for: str | None = None
) -> DataFrame:
    """Compute `group_rows` and the `offset` that converts a slot to a position, per group and block.

    For pre-aggregated input, `stands_for` names the column with the number of rows each row represents.
    """
    block_rows = F.sum(stands_for) if stands_for else F.count("*")
    group_window = Window.partitionBy(*keys)
    preceding_rows = F.sum("block_rows").over(group_window.orderBy("block")) - F.col(
        "block_rows"
    )
    return (
        sorted_rows.groupBy(*keys, "block")
        .agg(
            block_rows.alias("block_rows"),
            F.min("slot").alias("first_slot"),
            *aggregates
        )
        .withColumns(
            {
                "offset": preceding_rows - F.col("first_slot"),
                "group_rows": F.sum("block_rows").over(group_window),
            }
        )
        .drop("block_rows", "first_slot")
    )


def apply_offsets(
    sorted_rows: DataFrame, offsets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `position` from the block offsets. The join is not skewed, since each block fits in one task."""
    return (
        sorted_rows.join(hint_shuffle_hash(offsets), [*keys, "block"])
        .withColumn("position", F.col("slot") + F.col("offset"))
        .drop("slot", "offset")
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the zero-based `position` within each group and the group size, `group_rows`. Keys must not be null."""
    sorted_rows = sort_into_blocks(df, [*keys, *order_by])
    return apply_offsets(
        sorted_rows, stage(compute_block_offsets(sorted_rows, keys)), keys
    ).drop("block")
