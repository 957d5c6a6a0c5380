"""Moment sums: sufficient statistics for a linear model, with a size independent of the row count.

For the vector v = (1, x1 - o1, ..., xp - op), `sums` is the upper triangle of the sum of v v^T in
row-major order: the count, the linear sums, then the cross products. `origin` holds the o values.
Taking them from the series' own data avoids catastrophic cancellation in the variances and makes a
constant column exactly 0.

Sums with the same origin are additive. Spark can therefore aggregate them map-side, a large site costs
no more to shuffle than a small one, and partial sums can be reused across folds and streaming batches.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _array_expr(exprs) -> Column:
    return F.expr(f"array({', '.join(exprs)})")


def _sum_indexes(columns: Sequence[str]) -> range:
    return range((len(columns) + 1) * (len(columns) + 2) // 2)


def row_count_from_sums() -> Column:
    """Return the number of rows aggregated into unweighted `sums`."""
    return F.expr("bigint(sums[0])")


def aggregate_moments(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute `origin` and `sums` per group from rows that already have their series' `origin`."""
    indexes = range(len(columns))
    shifted_df = df.selectExpr(
        *group_cols,
        f"{weight_col or '1D'} AS _weight",
        *(f"origin[{index}] AS _o{index}" for index in indexes),
        *(
            f"`{name}` - origin[{index}] AS _d{index}"
            for index, name in enumerate(columns)
        ),
    )
    pairs = combinations_with_replacement(
        [[], *([f"_d{index}"] for index in indexes)], 2
    )
    terms = (
        left + right + (["_weight"] if weight_col else []) for left, right in pairs
    )
    return shifted_df.groupBy(*group_cols).agg(
        _array_expr(f"min(_o{index})" for index in indexes).alias("origin"),
        _array_expr(f"sum({' * '.join(factors) or '1D'})" for factors in terms).alias(
            "sums"
        ),
    )


def compute_moments(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute `origin` and `sums` per group from complete rows, using the column minimums as the origin.

    The sums are derived from Spark's covariances, which are also numerically stable. This takes a
    single pass and avoids joining an origin to every row.
    """
    indexes = range(len(columns))
    pairs = list(combinations_with_replacement(indexes, 2))
    values_df = df.selectExpr(
        *group_cols,
        *(f"double(`{name}`) AS _x{index}" for index, name in enumerate(columns)),
    )
    is_constant = [f"min(_x{i}) = max(_x{i})" for i in indexes]
    stats = values_df.groupBy(*group_cols).agg(
        F.count("*").cast("double").alias("_n"),
        _array_expr(f"min(_x{i})" for i in indexes).alias("origin"),
        *(
            F.expr(
                f"if({is_constant[i]}, min(_x{i}), avg(_x{i})) - min(_x{i}) AS _d{i}"
            )
            for i in indexes
        ),
        *(
            F.expr(
                f"if({is_constant[i]} OR {is_constant[j]}, 0, covar_pop(_x{i}, _x{j})) AS _c{i}_{j}"
            )
            for i, j in pairs
        ),
    )
    means = [
        "1",
        *(f"_d{i}" for i in indexes),
        *(f"(_c{i}_{j} + _d{i} * _d{j})" for i, j in pairs),
    ]
    return stats.select(
        *group_cols,
        "origin",
        _array_expr(f"_n * {mean}" for mean in means).alias("sums"),
    )


def moment_sum_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return the `origin` and `sums` aggregate expressions for combining moments with the same origin."""
    return [
        _array_expr(f"min(origin[{index}])" for index in range(len(columns))).alias(
            "origin"
        ),
        _array_expr(f"sum(sums[{index}])" for index in _sum_indexes(columns)).alias(
            "sums"
        ),
    ]


def merge_moments(
    moments: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Sum each group's moments after rebasing them to its minimum origin. Intended for few rows per group."""
    indexes = range(len(columns))
    pairs = list(combinations_with_replacement(range(len(columns) + 1), 2))
    shift = ["0", *(f"(origin[{index}] - lowest[{index}])" for index in indexes)]
    rebased_sums = (
        f"sums[{sum_index}] + {shift[i]} * sums[{j}] + {shift[j]} * sums[{i}] + {shift[i]} * {shift[j]} * sums[0]"
        for sum_index, (i, j) in enumerate(pairs)
    )
    min_origin = F.array(
        *(
            F.min(F.col("origin")[index]).over(Window.partitionBy(*group_cols))
            for index in indexes
        )
    )
    rebased_df = moments.withColumn("lowest", min_origin).withColumns(
        {"sums": _array_expr(rebased_sums), "origin": F.col("lowest")}
    )
    return rebased_df.groupBy(*group_cols).agg(*moment_sum_aggregates(columns))
