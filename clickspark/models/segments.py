"""Behavioural customer segmentation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.operators.events import (
    ADD_TO_CART,
    PAGE_VIEW,
    PLACED_ORDER,
    SEARCH,
    flatten,
    is_customer,
    is_type,
)
from clickspark.workspace import materialize

_COUNTED_TYPES = {
    "views": PAGE_VIEW,
    "searches": SEARCH,
    "cart_adds": ADD_TO_CART,
    "orders": PLACED_ORDER,
}


def segment_customers(
    events: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each customer's event counts and k-means `segment`, numbered from least to most active.

    Counts are log-transformed so that a few very large accounts do not each get their own segment.
    """
    counts = (
        F.count_if(is_type(event_type)).alias(name)
        for name, event_type in _COUNTED_TYPES.items()
    )
    customers = materialize(
        flatten(events).filter(is_customer()).groupBy("customer_id").agg(*counts)
    )

    # Most customers have the same few small counts, so train on distinct points weighted by frequency.
    features = [F.log1p(name) for name in _COUNTED_TYPES]
    weighted_points = (
        customers.groupBy(*_COUNTED_TYPES)
        .count()
        .withColumn("features", F.array(*features))
    )
    squared_distances = F.array(
        *(
            sum(
                (feature - float(coordinate)) ** 2
                for feature, coordinate in zip(features, centroid, strict=True)
            )
            for centroid in sorted(
                _fit_centroids(weighted_points, num_segments, seed),
                key=lambda centroid: (sum(centroid), *centroid),
            )
        )
    )
    nearest_centroid_idx = F.array_position("distances", F.array_min("distances")) - 1
    customers_with_distances = customers.withColumn(
        "distances", squared_distances.cast("array<double>")
    )
    return customers_with_distances.withColumn(
        "segment", nearest_centroid_idx.cast("int")
    ).drop("distances")


def _fit_centroids(
    weighted_points: DataFrame, num_segments: int, seed: int
) -> list[Sequence[float]]:
    """Return the k-means centroids of weighted points, or the points themselves if there are at most `num_segments`."""
    first_points = weighted_points.select("features").take(num_segments + 1)
    if len(first_points) <= num_segments:
        return [row.features for row in first_points]
    kmeans = KMeans(k=num_segments, weightCol="count", maxIter=60, tol=2e-3, seed=seed)
    return kmeans.fit(
        weighted_points.withColumn("features", array_to_vector(F.col("features")))
    ).clusterCenters()
