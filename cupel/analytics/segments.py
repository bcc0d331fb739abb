"""Payer segmentation by transaction count, active months and net revenue."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.numbers import zero_if_null
from cupel.operators.revenue import filter_payer_events
from cupel.scratch import materialize, scratch_folder

FEATURE_COLUMNS = ("transaction_count", "active_months", "net_revenue")

# K-means initialization modes, in order. The next is tried only if a cluster comes out empty.
_INIT_MODES = ("k-means||", *["random"] * 9)


def segment_payers(events: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each payer's three features and ``segment``, numbered by rising activity and spend.

    Segments are k-means clusters of the log-transformed, standardized features.
    """
    payers = materialize(
        filter_payer_events(events)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_distinct(F.trunc("event_time", "month")).alias("active_months"),
            zero_if_null(F.sum("amount")).alias("net_revenue"),
        )
    )
    features = _standardize_features(payers)
    with scratch_folder(events.sparkSession) as scratch:
        points = materialize(
            payers.groupBy(F.array(*features).alias("point")).count(), scratch
        )
        centroids = _fit_centroids(points, num_segments)
    return payers.withColumn("segment", _nearest_centroid(features, centroids))


def _standardize_features(payers: DataFrame) -> list[Column]:
    log_features = [
        F.log1p(F.greatest(F.col(name), F.lit(0)).cast("double"))
        for name in FEATURE_COLUMNS
    ]
    stats = payers.agg(
        *[
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        ]
    ).first()
    return [
        (col - mean) / stddev if has_variance else F.lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_features, stats, strict=True)
    ]


def _fit_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    """Fit k-means centroids to the distinct points, weighted by user count."""
    sample = [row.point for row in points.take(num_segments + 1)]
    if len(sample) <= num_segments:
        return sorted(sample, key=sum)
    vectors = points.select(array_to_vector(F.col("point")).alias("features"), "count")
    for seed, init_mode in enumerate(_INIT_MODES):
        kmeans = KMeans(
            k=num_segments, weightCol="count", initMode=init_mode, seed=seed
        )
        model = kmeans.setMaxIter(100).setTol(0.005).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            break
    return sorted((centroid.tolist() for centroid in model.clusterCenters()), key=sum)


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    distances = F.array(
        *[
            sum((x - c) ** 2 for x, c in zip(features, centroid, strict=True))
            for centroid in centroids
        ]
    ).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
