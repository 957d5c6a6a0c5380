"""Aggregate expressions for prediction error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate quantiles have a relative rank error of at most 1/SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def bias(actual: Column, predicted: Column) -> Column:
    """Return the mean error, which is positive when predictions are too high."""
    return F.avg(predicted - actual)


def mae(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(predicted - actual))


def mse(actual: Column, predicted: Column) -> Column:
    """Return the mean squared error."""
    error = predicted - actual
    return F.avg(error * error)


def is_constant(value: Column | str) -> Column:
    """Check whether all values are equal. Variance is unreliable for this due to floating-point error."""
    return F.min(value) == F.max(value)


def population_stddev(value: Column | str) -> Column:
    """Return the population standard deviation, which is exactly 0 for constant values."""
    return F.when(is_constant(value), 0.0).otherwise(F.stddev_pop(value))


def r2(actual: Column, predicted: Column) -> Column:
    """Return the coefficient of determination (R^2) within the group.

    The result is null for fewer than two rows. If the actual values are constant, it is 1 for exact
    predictions and 0 otherwise.
    """
    exact_match_score = F.bool_and(predicted == actual).cast("double")
    score = 1 - F.try_divide(mse(actual, predicted), F.var_pop(actual))
    return F.when(
        F.count(actual) >= 2,
        F.when(is_constant(actual), exact_match_score).otherwise(score),
    )


def approx_quantiles(value: Column | str, levels: dict[str, float]) -> list[Column]:
    """Return one named column per quantile level, all from a single mergeable, bounded-size sketch."""
    quantiles = F.percentile_approx(value, list(levels.values()), SKETCH_ACCURACY)
    return [quantiles[index].alias(name) for index, name in enumerate(levels)]
