"""Geographic hotspots of late deliveries, using weighted k-means over distinct destinations.

MLlib's k-means initialization depends on partitioning and ignores weights, and its clusters may
end up empty. Here, initialization samples from a hash of each point, so it is independent of
partitioning. Each iteration is one aggregation, and only centroids are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.errors import FitError
from parcelpace.functions.measures import row_count
from parcelpace.operators.grouping import summarize
from parcelpace.operators.sampling import SEED, uniform_draw
from parcelpace.session import create_small_dataframe
from parcelpace.sources.scratch import materialize

NUM_CLUSTERS = 8
TOLERANCE_DEGREES = 0.005
MAX_ITERATIONS = 500
_RESULT_SCHEMA = "cluster_id int, center_lat double, center_lng double, late_orders bigint, squared_error double"

Centroid = tuple[float, float]


def late_delivery_clusters(
    fact: DataFrame,
    k: int = NUM_CLUSTERS,
    seed: int = SEED,
    tolerance: float = TOLERANCE_DEGREES,
) -> DataFrame:
    """Return ``k`` non-empty clusters of late deliveries, numbered from south to north.

    With fewer than ``k`` distinct points, returns one cluster per point. Distance is Euclidean in
    degrees. Each centroid is within ``tolerance`` of the weighted mean of its points.
    """
    location_keys = {"lat": "customer_lat", "lng": "customer_lng"}
    points = materialize(
        summarize(fact.filter("is_late"), location_keys, weight=row_count()), "points"
    )
    centres = _seeded(points, [], k, seed)
    if not centres:
        return create_small_dataframe(fact.sparkSession, [], _RESULT_SCHEMA)
    for _ in range(MAX_ITERATIONS):
        clusters = sorted(_compute_cluster_stats(points, centres).collect())
        means = [(cluster.lat, cluster.lng) for cluster in clusters]
        if (
            len(means) == len(centres)
            and max(map(math.dist, centres, means)) <= tolerance
        ):
            rows = [
                (cluster.number, *centre, cluster.rows, cluster.squared_error)
                for centre, cluster in zip(centres, clusters)
            ]
            return create_small_dataframe(fact.sparkSession, rows, _RESULT_SCHEMA)
        centres = _seeded(points, means, len(centres), seed)
    raise FitError(f"The clusters did not settle in {MAX_ITERATIONS} steps")


def _seeded(
    points: DataFrame, centres: Sequence[Centroid], k: int, seed: int
) -> list[Centroid]:
    """Extend ``centres`` up to ``k`` with k-means++, sampling by weight times squared distance."""
    centres = list(centres)
    while len(centres) < k:
        squared_distance = (
            _nearest_centroid(centres)["squared_distance"] if centres else F.lit(1.0)
        )
        # Cast to float to drop a centroid's low-order bits, which vary with summation order.
        hash_keys = (F.col(axis).cast("float") for axis in ("lat", "lng"))
        exponential_draw = -F.log(uniform_draw(seed, F.lit(len(centres)), *hash_keys))
        sampled = (
            points.select(
                "lat",
                "lng",
                (F.col("weight") * squared_distance / exponential_draw).alias("odds"),
            )
            .orderBy(F.desc("odds"), "lat", "lng")
            .first()
        )
        if sampled is None or sampled.odds == 0:
            break
        centres.append((sampled.lat, sampled.lng))
    return sorted(centres)


def _compute_cluster_stats(points: DataFrame, centres: Sequence[Centroid]) -> DataFrame:
    return summarize(
        points.withColumn("nearest", _nearest_centroid(centres)),
        {"number": "nearest.number"},
        rows=F.sum("weight"),
        lat=F.expr("sum(weight * lat) / sum(weight)"),
        lng=F.expr("sum(weight * lng) / sum(weight)"),
        squared_error=F.expr("sum(weight * nearest.squared_distance)"),
    )


def _nearest_centroid(centres: Sequence[Centroid]) -> Column:
    """Return the nearest centroid's squared distance and cluster ID; ties go to the lowest ID."""
    distances = (
        f"pow(lat - {lat!r}D, 2) + pow(lng - {lng!r}D, 2)" for lat, lng in centres
    )
    candidates = (
        f"struct({distance} AS squared_distance, {cluster_id} AS number)"
        for cluster_id, distance in enumerate(distances, start=1)
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")
