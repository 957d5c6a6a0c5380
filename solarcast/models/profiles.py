"""Hourly profiles: analog day search within a site, and clustering of sites by production profile."""

from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from solarcast.columns import CLOUD, POWER
from solarcast.functions.clock import is_before_day, day_of, next_day, is_on_day
from solarcast.functions.energy import total_kwh
from solarcast.operators.revisions import row_write_order
from solarcast.scratch import stage

CLOUD_HOURS = range(6, 18)
DAY_HOURS = range(24)

# Clustering has converged when no centroid moves further than this.
CONVERGENCE_TOLERANCE = 1e-4


def find_analog_days(view: DataFrame, as_of: date, num_days: int = 3) -> DataFrame:
    """Find each site's fully measured past days whose hourly cloud cover is closest to tomorrow's.

    Rows are first aggregated by site and day, and each day is compared only with tomorrow.
    """
    day = F.col("analog_date")
    site_window = Window.partitionBy("site_id")
    hourly_cloud = (
        f"max_by({CLOUD}, if(cloud_hour = {hour}, row_id, NULL))"
        for hour in CLOUD_HOURS
    )
    daily_profiles = (
        view.where(is_before_day(as_of) | is_on_day(next_day(as_of)))
        .withColumns(
            {
                "cloud_hour": F.when(F.col(CLOUD).isNotNull(), F.hour("ts")),
                "row_id": row_write_order(),
            }
        )
        .groupBy("site_id", day_of().alias("analog_date"))
        .agg(
            F.expr(f"array({', '.join(hourly_cloud)})").alias("profile"),
            (F.count(POWER) == F.count("*")).alias("measured"),
            total_kwh(POWER).alias("energy_kwh"),
        )
        .where(~F.exists("profile", F.isnull))
    )
    tomorrow_profile = F.first(
        F.when(day > F.lit(as_of), F.col("profile")), ignorenulls=True
    )
    return (
        daily_profiles.withColumn("wanted", tomorrow_profile.over(site_window))
        .where((day < F.lit(as_of)) & F.col("measured") & F.col("wanted").isNotNull())
        .withColumn("distance", _euclidean_distance(F.col("profile"), F.col("wanted")))
        .withColumn(
            "rank", F.row_number().over(site_window.orderBy("distance", day.desc()))
        )
        .where(F.col("rank") <= num_days)
        .select("site_id", "rank", "analog_date", "distance", "energy_kwh")
        .withColumn("estimate_kwh", F.avg("energy_kwh").over(site_window))
    )


def build_production_profiles(past_df: DataFrame) -> DataFrame:
    """Build a `profile` for each producing site: the share of its total power in each hour of the day."""
    hourly_shares = (
        f"sum(if(clock_hour = {hour}, {POWER}, 0)) / sum({POWER})" for hour in DAY_HOURS
    )
    producing_df = past_df.where(F.col(POWER) > 0).withColumn(
        "clock_hour", F.hour("ts")
    )
    return producing_df.groupBy("site_id").agg(
        F.expr(f"array({', '.join(hourly_shares)})").alias("profile")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Add each profile's k-means `cluster` and its `distance` from that cluster's mean.

    MLlib provides the initial centroids but may leave a cluster empty, so its result is refined with
    Lloyd iterations until convergence, reseeding empty clusters at the profile furthest from its centroid.
    Clusters are numbered by their mean hour of production, so east-facing roofs come first.
    """
    profiles = stage(profiles)
    centroids = _initial_centroids(profiles, num_clusters, seed)
    if not centroids:
        return profiles.selectExpr(
            "*", "int(NULL) AS cluster", "double(NULL) AS distance"
        )
    while True:
        centroids = sorted(centroids, key=lambda centroid: np.dot(centroid, DAY_HOURS))
        assignments = _assign_clusters(profiles, centroids)
        summaries = _summarize_clusters(assignments)
        means = [np.array(summary.mean) for summary in summaries]
        if len(means) < num_clusters and any(summary.varied for summary in summaries):
            furthest = max(summary.worst for summary in summaries if summary.varied)
            centroids = [*means, np.array(furthest.profile)]
        elif (
            len(means) < len(centroids)
            or np.linalg.norm(np.subtract(means, centroids)) > CONVERGENCE_TOLERANCE
        ):
            centroids = means
        else:
            cluster_mean = _centroids_literal(means)[F.col("cluster")]
            return assignments.withColumn(
                "distance", _euclidean_distance(F.col("profile"), cluster_mean)
            )


def _initial_centroids(
    profiles: DataFrame, num_clusters: int, seed: int
) -> list[np.ndarray]:
    """Return MLlib's k-means centroids, or the distinct profiles if there are at most `num_clusters`.

    MLlib fails when there are fewer distinct points than clusters, and that case needs no fitting anyway.
    """
    distinct_rows = profiles.select("profile").distinct().take(num_clusters + 1)
    if len(distinct_rows) <= num_clusters:
        return [np.array(row.profile) for row in distinct_rows]
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        initSteps=num_clusters,
        maxIter=100,
        tol=CONVERGENCE_TOLERANCE,
    )
    return kmeans.fit(
        profiles.select(array_to_vector(F.col("profile")).alias("features"))
    ).clusterCenters()


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = F.zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _centroids_literal(centroids: list[np.ndarray]) -> Column:
    rows = (
        ", ".join(f"{float(value)!r}D" for value in centroid) for centroid in centroids
    )
    return F.array(*(F.expr(f"array({row})") for row in rows))


def _assign_clusters(profiles: DataFrame, centroids: list[np.ndarray]) -> DataFrame:
    distances = F.transform(
        _centroids_literal(centroids),
        lambda centroid: _euclidean_distance(F.col("profile"), centroid),
    )
    return profiles.withColumn("distances", distances).selectExpr(
        *profiles.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS cluster",
        "array_min(distances) AS distance",
    )


def _summarize_clusters(assignments: DataFrame) -> list[Row]:
    """Collect each non-empty cluster's `mean`, its furthest member (`worst`) and whether members differ (`varied`)."""
    means = ", ".join(f"avg(profile[{hour}])" for hour in DAY_HOURS)
    summaries = assignments.groupBy("cluster").agg(
        F.expr(f"array({means})").alias("mean"),
        F.max(F.struct("distance", "profile")).alias("worst"),
        (_euclidean_distance(F.min("profile"), F.max("profile")) > 1e-12).alias(
            "varied"
        ),
    )
    return sorted(summaries.collect())
