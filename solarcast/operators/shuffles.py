"""Repartition before a sort, scaling the number of partitions with the row count.

Adaptive query execution sizes partitions by compressed bytes and never increases their number.
Readings compress so well that such a partition holds millions of rows, and its sort spills.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

# Sorting this many view rows takes about 150 MB.
ROWS_PER_TASK = 1_000_000

# Above this many partitions, Spark by default also sorts on the map side of the shuffle.
# Partitions therefore grow to MAX_ROWS_PER_TASK before their number exceeds this threshold.
SMALL_TASK_COUNT = 200
MAX_ROWS_PER_TASK = 4_000_000


def sort_by_range(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally by `order`, using range partitions of bounded size."""
    return rows.repartitionByRange(
        *_num_partitions_args(rows), *order
    ).sortWithinPartitions(*order)


def repartition_by_keys(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Hash-partition by `keys`. Partition size is bounded as long as the rows per key are."""
    return rows.repartition(*_num_partitions_args(rows), *keys)


def _num_partitions_args(rows: DataFrame) -> list[int]:
    """Return `[num_partitions]`, or an empty list if the session default is sufficient."""
    spark, row_count = rows.sparkSession, rows.count()
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    num_waves = math.ceil(row_count / (parallelism * ROWS_PER_TASK))
    return (
        [
            max(
                parallelism,
                min(num_waves * parallelism, SMALL_TASK_COUNT),
                math.ceil(row_count / MAX_ROWS_PER_TASK),
            )
        ]
        if num_waves > 1
        else []
    )
