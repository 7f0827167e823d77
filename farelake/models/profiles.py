"""Clustering of pickup locations by hourly demand profile.

Implements Lloyd's k-means. MLlib's random initialization depends on the partitioning, and it may
return fewer clusters than requested. This version is deterministic and returns the full set of
clusters. Profiles stay distributed, and only the centroids are collected to the driver.
"""

from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import array_literal
from farelake.operators.demand import count_trips
from farelake.sources.storage import materialize_with_metrics

_HOURS = range(24)

# Round centroids so that floating-point summation order cannot change the result.
_DECIMALS = 12

Centre = list[float]


def _build_hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    hourly_counts = count_trips(
        trips, "pulocationid", F.hour("pickup_datetime").alias("hour")
    )
    locations = hourly_counts.groupBy("pulocationid").agg(
        F.sum("trip_count").alias("trip_count"),
        F.min_by("hour", F.struct(-F.col("trip_count"), "hour")).alias("peak_hour"),
        F.map_from_entries(F.collect_list(F.struct("hour", "trip_count"))).alias(
            "by_hour"
        ),
    )

    def hourly_share(hour: Column) -> Column:
        return F.coalesce(F.try_element_at("by_hour", hour), F.lit(0)) / F.col(
            "trip_count"
        )

    eligible_locations = locations.filter(F.col("trip_count") >= min_trips)
    return eligible_locations.withColumn(
        "profile", F.transform(F.lit(list(_HOURS)), hourly_share)
    ).drop("by_hour")


def _assign_clusters(profiles: DataFrame, centroids: list[Centre]) -> DataFrame:
    """Add the nearest centroid's 1-based index (`cluster`) and distance (`centre_distance`)."""

    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centroid, lambda share, mean: (share - mean) ** 2
        )
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    centroid_array = array_literal(centroids, "array<array<double>>")
    return (
        profiles.withColumn(
            "distances", F.transform(centroid_array, euclidean_distance)
        )
        .withColumn("centre_distance", F.array_min("distances"))
        .withColumn("cluster", F.array_position("distances", F.col("centre_distance")))
    )


def _add_missing_centres(
    profiles: DataFrame, centroids: list[Centre], num_clusters: int
) -> list[Centre]:
    """Add centroids until there are `num_clusters` or every profile matches a centroid.

    Uses farthest-point seeding, weighted toward high-volume locations because low-volume profiles
    are noisy.
    """
    distance = F.coalesce("centre_distance", F.lit(1.0))
    priority = F.struct(distance * F.sqrt("trip_count"), "pulocationid")
    while len(centroids) < num_clusters:
        candidates = _assign_clusters(profiles, centroids).filter(
            distance > 10.0 ** (2 - _DECIMALS)
        )
        profile = candidates.agg(F.max_by("profile", priority)).first()[0]
        if profile is None:
            break
        centroids = [*centroids, profile]
    return centroids


def _recompute_centres(profiles: DataFrame, centroids: list[Centre]) -> list[Centre]:
    """Return the mean profile of each non-empty cluster."""
    shares = _assign_clusters(profiles, centroids).select(
        "cluster", F.posexplode("profile")
    )
    means = (
        shares.groupBy("cluster", "pos").agg(F.round(F.avg("col"), _DECIMALS)).collect()
    )
    return [
        [mean for *_, mean in rows] for _, rows in groupby(sorted(means), itemgetter(0))
    ]


def zone_profile_clusters(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 10
) -> DataFrame:
    """Cluster locations with at least `min_trips` trips by their hourly pickup distribution."""
    profiles, _ = materialize_with_metrics(_build_hourly_profiles(trips, min_trips))
    centroids, previous_centroids = [], None
    while centroids != previous_centroids:
        previous_centroids = centroids
        centroids = _recompute_centres(
            profiles, _add_missing_centres(profiles, centroids, num_clusters)
        )
    return _assign_clusters(profiles, centroids).select(
        "pulocationid",
        "trip_count",
        "peak_hour",
        F.min("pulocationid").over(Window.partitionBy("cluster")).alias("cluster_id"),
        "centre_distance",
    )
