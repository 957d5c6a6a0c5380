"""Time-ordered history of each series, divided into train, validation and test splits."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarcast.columns import ELEVATION, TIME_ORDER
from solarcast.functions.nulls import all_not_null
from solarcast.models.recipe import ModelSpec
from solarcast.operators.joins import is_broadcastable, hint_shuffle_hash
from solarcast.operators.ranking import (
    apply_offsets,
    compute_block_offsets,
    sort_into_blocks,
)
from solarcast.operators.revisions import newest
from solarcast.operators.shuffles import repartition_by_keys
from solarcast.scratch import stage


def in_train() -> Column:
    """Return whether a history row is in the training split."""
    return F.expr("position < n_train")


def in_holdout() -> Column:
    """Return whether a history row is in the validation or test split."""
    return F.expr("position >= n_train AND position < n_kept")


def in_any_split() -> Column:
    """Return whether a history row is in any split, as opposed to the trimmed tail."""
    return F.expr("position < n_kept")


def split_name(spec: ModelSpec) -> Column:
    """Label a row outside the trimmed tail as `Train`, `Validation` or `Test`."""
    validation_end = F.expr(f"n_kept * {spec.train_pct + spec.validation_pct} div 100")
    return (
        F.when(in_train(), "Train")
        .when(F.col("position") < validation_end, "Validation")
        .otherwise("Test")
    )


def train_size(spec: ModelSpec) -> Column:
    """Return the number of training rows among a series' `n_kept` rows."""
    return F.expr(f"n_kept * {spec.train_pct} div 100")


def _with_split_sizes(counts: DataFrame, spec: ModelSpec) -> DataFrame:
    """Derive `n_kept` and `n_train` from a series' complete row count, `group_rows`, and its `trimmed` count."""
    sizes = counts.withColumn("n_kept", F.expr("group_rows - coalesce(trimmed, 0)"))
    return sizes.withColumn("n_train", train_size(spec)).drop("group_rows", "trimmed")


def compute_series_sizes(
    past_df: DataFrame, spec: ModelSpec = ModelSpec()
) -> DataFrame:
    """Compute the same result as `History.sizes` without the full sort, for callers that only need the sizes."""
    keys = list(spec.keys)
    flagged_df = past_df.withColumn("complete", all_not_null(spec.columns))
    counts = (
        flagged_df.where("complete").groupBy(keys).agg(F.count("*").alias("group_rows"))
    )
    tails = newest(flagged_df, keys, TIME_ORDER, spec.tail_rows).groupBy(keys)
    return _with_split_sizes(
        counts.join(tails.agg(F.count_if("complete").alias("trimmed")), keys, "left"),
        spec,
    )


def _compute_block_stats(sorted_rows: DataFrame, spec: ModelSpec) -> DataFrame:
    """Compute offsets, first values and sizes for complete and incomplete rows in one pass, without re-sorting.

    Slots are consecutive, so bucketing by `slot % tail_rows` and taking the latest row of each bucket
    yields exactly the last `tail_rows` rows of a block. Only those rows can be in the series' tail.
    """
    keys = [*spec.keys, "complete"]
    series_window = Window.partitionBy(*spec.keys)
    first_values = ", ".join(f"double(min_by(`{name}`, slot))" for name in spec.columns)
    buckets = sorted_rows.groupBy(
        *keys, "block", F.col("slot") % max(spec.tail_rows, 1)
    ).agg(
        F.count("*").alias("lane_rows"),
        F.min("slot").alias("slot"),
        F.expr(f"array({first_values}) AS origin"),
        *(F.max_by(name, "slot").alias(name) for name in TIME_ORDER),
    )
    recency_rank = F.row_number().over(series_window.orderBy(*map(F.desc, TIME_ORDER)))
    buckets = buckets.withColumns(
        {
            "in_tail": recency_rank <= spec.tail_rows,
            "n_past": F.sum("lane_rows").over(series_window),
        }
    )
    agg_exprs = (
        "min_by(origin, slot) AS origin",
        "min(n_past) AS n_past",
        "count_if(in_tail) AS trimmed",
    )
    blocks = compute_block_offsets(
        buckets, keys, *map(F.expr, agg_exprs), stands_for="lane_rows"
    )
    window = Window.partitionBy(*keys)
    group_stats = {
        "trimmed": F.sum("trimmed").over(window),
        "origin": F.first("origin").over(window.orderBy("block")),
    }
    return _with_split_sizes(blocks.withColumns(group_stats), spec)


@dataclass(frozen=True)
class History:
    """Historical rows, sorted once so that trimming, splits and folds are all range filters on `position`.

    The last `tail_rows` rows of each series are trimmed, complete or not. Rows with a null feature or
    target are then dropped. This leaves `n_kept` rows, of which the first `n_train` are for training.

    Attributes:
        sorted_rows: All historical rows, with `complete`, `block` and `slot`.
        complete_rows: The rows with no null feature or target, laid out for the join with `blocks`.
        blocks: One row per series and block, with the series' sizes and first values.
        row_counts: `n_kept` and the total row count `n_past` per series, including series with no complete rows.
    """

    recipe: ModelSpec
    sorted_rows: DataFrame
    complete_rows: DataFrame
    blocks: DataFrame
    row_counts: DataFrame

    @classmethod
    def of(cls, past_df: DataFrame, spec: ModelSpec = ModelSpec()) -> Self:
        """Sort `past_df` and compute its block statistics, keeping only the columns that `spec` needs."""
        keys = spec.keys
        required_cols = dict.fromkeys([*keys, *TIME_ORDER, *spec.columns, ELEVATION])
        flagged_df = past_df.select(
            *required_cols, all_not_null(spec.columns).alias("complete")
        )
        sorted_rows = sort_into_blocks(flagged_df, [*keys, "complete", *TIME_ORDER])
        block_stats = stage(_compute_block_stats(sorted_rows, spec))
        blocks = block_stats.where("complete").drop("complete", "n_past")
        agg_exprs = ("min(n_past) AS n_past", "max(if(complete, n_kept, 0)) AS n_kept")
        row_counts = block_stats.groupBy(*keys).agg(*map(F.expr, agg_exprs))
        return cls(spec, sorted_rows, sorted_rows.where("complete"), blocks, row_counts)

    @cached_property
    def rows(self) -> DataFrame:
        """The complete rows, including the tail, with `position`, `n_kept`, `n_train` and `origin`."""
        return apply_offsets(self.complete_rows, self.blocks, self._row_keys)

    @property
    def _row_keys(self) -> list[str]:
        """The series keys present in the rows. Series that share rows, such as a site's replays, have extra keys."""
        return [name for name in self.recipe.keys if name in self.sorted_rows.columns]

    @property
    def sizes(self) -> DataFrame:
        """`n_kept` and `n_train` for each series with at least one complete row."""
        return self.blocks.select(*self.recipe.keys, "n_kept", "n_train").distinct()

    @property
    def incomplete_rows(self) -> DataFrame:
        """The historical rows excluded from modelling because a feature or the target is null."""
        return self.sorted_rows.where("NOT complete").drop("complete", "block", "slot")

    def trainable(self, min_train_rows: int | None = None) -> Self:
        """Filter to series with at least `min_train_rows` training rows, by default enough to cross-validate."""
        has_enough_rows = F.col("n_train") >= (
            min_train_rows or self.recipe.min_train_rows
        )
        return replace(self, blocks=self.blocks.where(has_enough_rows))

    def only(self, series_keys: DataFrame) -> Self:
        """Filter to the series listed in `series_keys`."""
        blocks = self.blocks.join(series_keys, list(self.recipe.keys), "left_semi")
        return replace(self, blocks=stage(blocks))

    def joined(self, series_df: DataFrame) -> DataFrame:
        """Join `rows` to a table with one row per series, such as the model table.

        A table too large to broadcast is replicated to each block of its series, which avoids skew
        from large series and shuffles the rows at most once. As long as `blocks` can be broadcast,
        a filter on `position` is pushed down below that shuffle.
        """
        keys = list(self.recipe.keys)
        series_df = series_df.drop("n_train")
        if is_broadcastable(series_df):
            return self.rows.join(F.broadcast(series_df), keys)
        if keys == self._row_keys:
            replicated_df = self.blocks.select(*keys, "block").join(series_df, keys)
            return self.rows.join(hint_shuffle_hash(replicated_df), [*keys, "block"])
        return apply_offsets(
            self.complete_rows, self.blocks.join(series_df, keys), self._row_keys
        )

    @contextmanager
    def for_several_passes(self) -> Iterator[Self]:
        """Yield this history, prepared so that repeated passes over its rows share at most one shuffle.

        No shuffle is needed if `blocks` can be broadcast. Otherwise the rows are partitioned and sorted
        by the join keys and persisted to executor disk; lost partitions are recomputed from the staged
        table. The persisted rows omit `ts` and `row_id`, so callers must use `position` instead.
        """
        if self.complete_rows.is_cached or is_broadcastable(self.blocks):
            yield self
            return
        join_keys = [*self._row_keys, "block"]
        pruned_df = self.complete_rows.drop(*TIME_ORDER)
        cached_df = (
            repartition_by_keys(pruned_df, join_keys)
            .sortWithinPartitions(*join_keys)
            .persist(StorageLevel.DISK_ONLY)
        )
        try:
            yield replace(self, complete_rows=cached_df)
        finally:
            cached_df.unpersist()
