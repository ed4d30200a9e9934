"""Cluster stores by their hourly demand profile.

Uses Lloyd's k-means, initialized from each store's busiest daypart. MLlib's KMeans does not accept
initial centroids; this initialization makes the result deterministic and at least as compact as
grouping by daypart alone. Only the centroids are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.events import is_sale
from stocktide.functions.time import local_hour
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.session import checkpoint_reliably

_HOURS = range(24)

Centroids = list[list[float]]


def cluster_stores(
    clean_events: DataFrame, num_clusters: int = 4, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the cluster and squared distance to its centroid for each store with sales."""
    profiles = checkpoint_reliably(
        _build_hourly_profiles(clean_events, num_clusters, policy)
    )
    num_centroids = min(num_clusters, profiles.select("profile").distinct().count())
    assignments = profiles.withColumn("distance", F.lit(0.0))
    seen_centroids = []
    while num_centroids:
        centroids = _compute_centroids(assignments)
        while len(centroids) < num_centroids:
            farthest_stores = _assign_nearest_centroid(profiles, centroids).orderBy(
                F.desc("distance"), "store_id"
            )
            centroids.append(farthest_stores.first()["profile"])
        if centroids in seen_centroids:
            break
        seen_centroids.append(centroids)
        assignments = _assign_nearest_centroid(profiles, centroids)
    return assignments.select("store_id", "sale_events", "cluster_no", "distance")


def _build_hourly_profiles(
    clean_events: DataFrame, num_dayparts: int, policy: Policy
) -> DataFrame:
    """Compute each store's share of sales per hour, with its busiest daypart as ``cluster_no``."""
    hourly_shares = ", ".join(f"count_if(hour = {hour}) / count(*)" for hour in _HOURS)
    daypart_counts = ", ".join(
        f"count_if(hour * {num_dayparts} div 24 = {part})"
        for part in range(num_dayparts)
    )
    return (
        clean_events.filter(is_sale())
        .withColumn("hour", local_hour("event_time", policy.utc_offset_hours))
        .groupBy("store_id")
        .agg(
            F.count("*").alias("sale_events"),
            F.expr(f"array({hourly_shares})").alias("profile"),
            F.expr(f"array({daypart_counts})").alias("parts"),
        )
        .withColumn(
            "cluster_no", F.expr("int(array_position(parts, array_max(parts))) - 1")
        )
    )


def _compute_centroids(assignments: DataFrame) -> Centroids:
    """Return each non-empty cluster's mean profile. Decimal sums are independent of row order."""
    means = ", ".join(
        f"double(avg(cast(profile[{hour}] AS decimal(22, 20))))" for hour in _HOURS
    )
    centroids = assignments.groupBy("cluster_no").agg(F.expr(f"array({means})"))
    return [centroid for _, centroid in sorted(centroids.collect())]


def _assign_nearest_centroid(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    squared_diffs = "zip_with(profile, centre, (x, y) -> (x - y) * (x - y))"
    distances = f"transform(centres, centre -> aggregate({squared_diffs}, 0D, (total, x) -> total + x))"
    return (
        profiles.withColumn("centres", F.lit(centroids))
        .withColumn("distances", F.expr(distances))
        .withColumn("distance", F.array_min("distances"))
        .withColumn(
            "cluster_no", F.expr("int(array_position(distances, distance)) - 1")
        )
    )
