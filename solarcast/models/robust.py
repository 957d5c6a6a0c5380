"""Least absolute deviations regression, which is far less sensitive to spikes and outages than least squares.

Absolute error cannot be computed from moment sums, so fitting needs the individual rows. Each series is
hash-partitioned into shards of bounded size, each shard is solved in a task, and the shard models are
averaged. No single model can beat the shards' combined lower bounds, so they also bound the series' error.

Whatever its shard count, a series has converged only when its error is within `DUALITY_GAP_TOLERANCE` of
a certified lower bound. Until then it takes distributed Newton steps on a smoothed absolute error. Each
step keeps the best model so far and yields a feasible dual solution, which tightens the lower bound.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarcast.models import lasso
from solarcast.models.history import History, in_train
from solarcast.models.lasso import ModelVariant
from solarcast.models.moments import aggregate_moments
from solarcast.models.recipe import ModelSpec
from solarcast.numerics.absolute import fit_least_absolute
from solarcast.scratch import stage

SHARD_ROWS = 20_000

DUALITY_GAP_TOLERANCE = 0.005
MAX_STEPS = 60

# The loss |r| is smoothed to sqrt(r^2 + s^2), where s is this fraction of the MAE. Smoothing loosens the
# lower bound by at most 0.3 * s, which must stay within the duality gap tolerance.
LOSS_SMOOTHING = 0.01

# The fractions of a full Newton step that the line search evaluates in a single pass.
LINE_SEARCH_STEP_SIZES = [0.5**exponent for exponent in range(16)]


def fit_least_absolute_models(
    history: History, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Fit each series with enough rows, returning unscaled `intercept` and `coef`, `train_mae` and `proven`.

    `proven` is false only if the duality gap still exceeds the tolerance after `MAX_STEPS` steps.
    """
    recipe = history.recipe
    history = history.trainable()
    is_converged = (
        F.col("train_mae") <= F.col("floor_mae") * (1 + DUALITY_GAP_TOLERANCE) + 1e-6
    ).eqNullSafe(True)
    converged_dfs = []
    models = stage(_average_shard_models(history, shard_rows))
    for update_fn in [_with_train_mae, *[_newton_step] * MAX_STEPS]:
        if (pending_df := models.where(~is_converged)).isEmpty():
            break
        converged_dfs.append(models.where(is_converged))
        models = stage(update_fn(history, pending_df))
    return reduce(DataFrame.unionByName, converged_dfs, models).select(
        *recipe.keys,
        "n_train",
        F.col("weights")[0].alias("intercept"),
        F.slice("weights", 2, len(recipe.features)).alias("coef"),
        "train_mae",
        is_converged.alias("proven"),
    )


def _average_shard_models(history: History, shard_rows: int) -> DataFrame:
    """Fit one model per shard and average them per series; `train_mae` is null unless there is a single shard."""
    keys = list(history.recipe.keys)
    columns = list(history.recipe.columns)

    def fit_shard(table: pa.Table) -> pa.Table:
        values = np.column_stack([table[name].to_numpy() for name in columns]).astype(
            float
        )
        weights, error, lower_bound = fit_least_absolute(values[:, :-1], values[:, -1])
        result = {
            "rows": [len(table)],
            "weights": [weights],
            "error": [error],
            "floor": [lower_bound],
        }
        return pa.table({name: table[name][:1] for name in keys} | result)

    shard_id = F.pmod(F.xxhash64("position"), F.ceil(F.col("n_train") / shard_rows))
    train_df = history.rows.where(in_train()).select(
        *keys, *columns, shard_id.alias("shard")
    )
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in train_df.select(*keys).dtypes
    )
    shard_models = train_df.groupBy(*keys, "shard").applyInArrow(
        fit_shard,
        f"{key_schema}, rows bigint, weights array<double>, error double, floor double",
    )
    models = shard_models.groupBy(*keys).agg(
        F.sum("rows").alias("n_train"),
        F.array(
            *(F.avg(F.col("weights")[index]) for index in range(len(columns)))
        ).alias("weights"),
        F.expr("sum(floor) / sum(rows)").alias("floor_mae"),
        F.expr("if(count(*) = 1, sum(error) / sum(rows), NULL)").alias("train_mae"),
    )
    # `weights` is the best model so far; `point` is the current iterate, where the next step starts.
    return models.withColumn("point", F.col("weights"))


def _linear_predictor(recipe: ModelSpec, weights: str) -> Column:
    terms = (
        f"{weights}[{index}] * `{name}`"
        for index, name in enumerate(recipe.features, start=1)
    )
    return F.expr(" + ".join([f"{weights}[0]", *terms]))


def _compute_residuals(history: History, models: DataFrame) -> DataFrame:
    """Return the training rows with their `residual` and the smoothed loss's derivatives, `slope` and `curvature`."""
    recipe = history.recipe
    residual = F.col("residual")
    smoothing = F.col("rounding")
    smoothed_loss = F.hypot(residual, smoothing)
    return (
        history.joined(models)
        .where(in_train())
        .withColumn(
            "residual", F.col(recipe.target) - _linear_predictor(recipe, "point")
        )
        .withColumn("rounding", LOSS_SMOOTHING * F.col("train_mae"))
        .withColumns(
            {
                "slope": residual / smoothed_loss,
                "curvature": smoothing**2 / smoothed_loss**3,
            }
        )
    )


def _with_train_mae(history: History, models: DataFrame) -> DataFrame:
    keys = list(history.recipe.keys)
    errors = (
        _compute_residuals(history, models)
        .groupBy(*keys)
        .agg(F.avg(F.abs("residual")).alias("train_mae"))
    )
    return models.drop("train_mae").join(errors, keys)


def _with_newton_direction(history: History, models: DataFrame) -> DataFrame:
    """Add the Newton `direction`, computed by weighted least squares."""
    recipe = history.recipe
    keys = list(history.recipe.keys)
    residuals = _compute_residuals(history, models).withColumn(
        "response", F.expr("slope / curvature")
    )
    slopes = [
        f"fit.coefs[0][{index}] / fit.scale[{index}]"
        for index in range(len(recipe.features))
    ]
    offsets = (f"{slope} * fit.mean[{index}]" for index, slope in enumerate(slopes))
    intercept = " - ".join(["fit.intercept", *offsets])
    directions = (
        aggregate_moments(residuals, keys, (*recipe.features, "response"), "curvature")
        .withColumn("fit", lasso.fit(recipe.features, [ModelVariant(0.0)]))
        .selectExpr(*keys, f"array({', '.join([intercept, *slopes])}) AS direction")
    )
    return stage(models.join(directions, keys))


def _newton_step(history: History, models: DataFrame) -> DataFrame:
    """Take a Newton step with a line search on the smoothed loss, keeping the best model and lower bound so far.

    The linearised loss derivatives at the full step are orthogonal to every feature. Scaled into [-1, 1]
    they are dual feasible, so their mean product with the residuals is a lower bound on any model's MAE.
    """
    keys = list(history.recipe.keys)
    directions = _with_newton_direction(history, models)
    residuals = _compute_residuals(history, directions).withColumn(
        "change", _linear_predictor(history.recipe, "direction")
    )

    def line_search(loss_template: str) -> Column:
        losses = {
            step_size: loss_template.format(f"residual - {step_size}D * change")
            for step_size in LINE_SEARCH_STEP_SIZES
        }
        candidates = (
            f"struct(avg({losses[step_size]}) AS error, {step_size}D AS length)"
            for step_size in losses
        )
        return F.expr(f"least({', '.join(candidates)})")

    def apply_step(step_col: str) -> Column:
        return F.zip_with(
            "point",
            "direction",
            lambda weight, delta: weight + F.col(f"{step_col}.length") * delta,
        )

    dual = F.expr("slope - curvature * change")
    search_results = residuals.groupBy(*keys).agg(
        line_search("abs({})").alias("exact"),
        line_search("hypot({}, rounding)").alias("rounded"),
        F.try_divide(F.avg(dual * F.col("residual")), F.max(F.abs(dual))).alias(
            "floor"
        ),
    )
    updates = {
        "weights": F.when(
            F.expr("exact.error < train_mae"), apply_step("exact")
        ).otherwise(F.col("weights")),
        "train_mae": F.least("train_mae", "exact.error"),
        "floor_mae": F.greatest("floor_mae", F.nanvl("floor", "floor_mae")),
        "point": apply_step("rounded"),
    }
    return (
        directions.join(search_results, keys)
        .withColumns(updates)
        .select(*models.columns)
    )
