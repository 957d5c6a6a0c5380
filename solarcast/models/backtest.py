"""Point-in-time backtesting: replay past daily runs using only the data available on each run date."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarcast.columns import TIME_ORDER
from solarcast.functions.clock import is_before_day, day_of, next_day
from solarcast.functions.energy import total_kwh
from solarcast.functions.metrics import mae
from solarcast.models.forecasting import predict
from solarcast.models.history import History, train_size
from solarcast.models.recipe import ModelSpec
from solarcast.models.tuning import tune
from solarcast.operators.revisions import get_latest_records
from solarcast.scratch import stage


def build_backtest_history(
    past_df: DataFrame, start_date: date, end_date: date, recipe: ModelSpec
) -> History:
    """Build a history with one series per site and `as_of` date from `start_date` to `end_date`.

    An earlier run's rows are a prefix of a later run's, so all runs share one sort and one set of
    row positions, and differ only in their row counts.
    """
    history = History.of(
        past_df.where(is_before_day(end_date)), replace(recipe, tail_rows=0)
    )
    run_sizes = _compute_run_sizes(history.sorted_rows, start_date, end_date, recipe)
    blocks = history.blocks.drop("n_kept", "n_train").join(run_sizes, list(recipe.keys))
    return replace(
        history,
        recipe=replace(recipe, keys=(*recipe.keys, "as_of")),
        blocks=stage(blocks),
    )


def _compute_run_sizes(
    sorted_rows: DataFrame, start_date: date, end_date: date, recipe: ModelSpec
) -> DataFrame:
    """Compute `n_kept` (complete rows outside the trimmed tail) and `n_train` per series and run.

    The tail's complete rows are counted by subtracting its incomplete ones. A row can only be in a tail
    if it is in the tail of the first run that includes it, so rows are ranked once rather than once per run.
    """
    keys, tail_rows = recipe.keys, recipe.tail_rows
    run_keys = [*keys, "as_of"]
    dated_df = sorted_rows.withColumn(
        "as_of", F.greatest(day_of() + 1, F.lit(start_date))
    )
    totals = (
        dated_df.groupBy(*run_keys)
        .agg(F.count("*").alias("rows"), F.count_if("complete").alias("complete"))
        .withColumn("as_of", F.explode(F.sequence("as_of", F.lit(end_date))))
        .groupBy(*run_keys)
        .agg(F.sum("rows").alias("rows"), F.sum("complete").alias("complete"))
    )
    incomplete = (
        get_latest_records(dated_df, run_keys, TIME_ORDER, tail_rows)
        .where("NOT complete")
        .groupBy(*run_keys)
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("as_of")
    n_incomplete_sql = f"size(filter(places, place -> place >= rows - {tail_rows}))"
    return (
        totals.join(
            incomplete.agg(F.collect_list("age").alias("ages")), run_keys, "left"
        )
        .withColumn("places", F.expr("transform(ages, age -> rows - age)"))
        .withColumn(
            "places", F.flatten(F.collect_list("places").over(cumulative_window))
        )
        .selectExpr(
            *run_keys,
            f"complete - least(rows, {tail_rows}) + {n_incomplete_sql} AS n_kept",
        )
        .withColumn("n_train", train_size(recipe))
    )


def backtest(
    past_df: DataFrame,
    start_date: date,
    end_date: date,
    recipe: ModelSpec = ModelSpec(),
    min_train_rows: int = 480,
) -> DataFrame:
    """Retune the model for each site and run date, and score its forecast against the measurements."""
    history = build_backtest_history(past_df, start_date, end_date, recipe).trainable(
        min_train_rows
    )
    run_keys = list(history.recipe.keys)
    models = tune(history)
    actual = F.col(recipe.target)
    actuals_df = past_df.where(
        ~is_before_day(next_day(start_date)) & actual.isNotNull()
    )
    scores = (
        predict(actuals_df.withColumn("as_of", day_of() - 1), models, history.recipe)
        .groupBy(*run_keys)
        .agg(
            F.count("*").alias("n_rows"),
            mae(actual, F.col("predicted_w")).alias("mae"),
            total_kwh("predicted_w").alias("forecast_kwh"),
            total_kwh(actual).alias("measured_kwh"),
        )
    )
    runs = models.select(*run_keys, "alpha", "n_train").join(scores, run_keys)
    return runs.withColumn("as_of", F.col("as_of") + 1).withColumnRenamed(
        "as_of", "forecast_date"
    )
