"""Feature diagnostics that do not require a fitted model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarcast.columns import POWER
from solarcast.functions.metrics import is_constant
from solarcast.functions.sun import is_sun_up
from solarcast.models.history import History, in_train
from solarcast.operators.joins import lookup_join
from solarcast.scratch import stage


def _unpivot_features(
    df: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot features to long format, identified by index because it is a cheaper grouping key than a name."""
    values = F.array(*(F.col(name).cast("double") for name in features))
    return df.select(*id_cols, F.posexplode(values).alias("feature", "value"))


def _feature_name(features: Sequence[str]) -> Column:
    return F.lit(list(features))[F.col("feature")]


def power_correlations(past_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's Pearson correlation with daytime power per site, or null if either is constant."""
    daytime_df = past_df.where(is_sun_up() & F.col(POWER).isNotNull())
    value = F.col("value")
    power = F.when(value.isNotNull(), F.col(POWER))
    pearson_r = F.try_divide(
        F.covar_pop(value, power), F.stddev_pop(value) * F.stddev_pop(power)
    )
    correlation = F.when(~is_constant(value) & ~is_constant(power), pearson_r)
    return (
        _unpivot_features(daytime_df, features, "site_id", POWER)
        .groupBy("site_id", "feature")
        .agg(F.count(value).alias("n_rows"), correlation.alias("correlation"))
        .withColumn("feature", _feature_name(features))
    )


def check_feature_ranges(
    history: History, tomorrow_df: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return the training range and the count of tomorrow's out-of-range rows per series and feature."""
    keys = history.recipe.keys
    features = history.recipe.features
    group_keys = [*keys, "feature"]
    value = F.col("value")
    train_ranges = stage(
        _unpivot_features(history.rows.where(in_train()), features, *keys)
        .groupBy(*group_keys)
        .agg(
            F.min(value).alias("train_min"),
            F.max(value).alias("train_max"),
            F.avg(value).alias("train_mean"),
        )
    )
    tomorrow_stats = (
        lookup_join(
            _unpivot_features(tomorrow_df, features, *keys, "row_id"),
            train_ranges,
            group_keys,
        )
        .groupBy(*group_keys)
        .agg(
            F.count(value).alias("tomorrow_rows"),
            F.avg(value).alias("tomorrow_mean"),
            F.count_if(value < F.col("train_min") - tolerance).alias("rows_below"),
            F.count_if(value > F.col("train_max") + tolerance).alias("rows_above"),
        )
    )
    return (
        train_ranges.join(tomorrow_stats, group_keys, "left")
        .fillna(0, ["tomorrow_rows", "rows_below", "rows_above"])
        .withColumn("feature", _feature_name(features))
    )
