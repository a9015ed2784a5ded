"""K-means segmentation of visitors by their discovery method shares."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import vocabulary as V
from shoptrail.plans.actions import get_discovery_actions, filter_known_visitors
from shoptrail.sources.frames import create_small_dataframe
from shoptrail.sources.scratch import scratch_scope, staged

SHARE_COLUMNS = {
    V.LISTING_LANDING: "plp_share",
    V.PRODUCT_LANDING: "pdp_share",
    V.PROMOTION: "promotion_share",
    V.SEARCH: "search_share",
}

# K-means has converged when no centroid moves farther than this.
CONVERGENCE_TOLERANCE = 0.005

ShareVector = tuple[float, ...]


@dataclass(frozen=True)
class Segment:
    """The visitor count and mean share vector of the cluster assigned to the centroid `anchor`."""

    anchor: ShareVector
    users: int
    centre: ShareVector


def compute_method_shares(hits: DataFrame) -> DataFrame:
    """Compute each discovery method's share of a visitor's distinct discovery actions."""
    actions = (
        filter_known_visitors(get_discovery_actions(hits)).drop("session_id").distinct()
    )
    share_exprs = (
        (F.count_if(F.col("disco_action") == method) / F.count("*")).alias(name)
        for method, name in SHARE_COLUMNS.items()
    )
    return actions.groupBy("user_pseudo_id").agg(*share_exprs)


def fit_segments(method_shares: DataFrame) -> list[Segment]:
    """Fit four segments, or one per distinct share vector if there are fewer.

    Lloyd's algorithm is initialised with a one-hot centroid per method, which groups visitors by
    their most used method, and can only improve on that. MLlib's k-means does not accept these
    initial centroids and may leave a cluster empty. Each iteration runs over the distinct share
    vectors, weighted by visitor count.
    """
    with scratch_scope():
        points = staged(method_shares.groupBy(*SHARE_COLUMNS.values()).count())
        num_clusters = min(len(SHARE_COLUMNS), points.count())
        centroids = [
            tuple(float(method == seed_method) for method in SHARE_COLUMNS)
            for seed_method in SHARE_COLUMNS
        ]
        while True:
            segments = _aggregate_clusters(points, centroids)
            centroids = [segment.centre for segment in segments]
            if len(segments) < num_clusters:
                centroids.append(_find_farthest_point(points, centroids))
            elif all(
                math.dist(s.anchor, s.centre) <= CONVERGENCE_TOLERANCE for s in segments
            ):
                return segments


def assign_segments(method_shares: DataFrame, segments: list[Segment]) -> DataFrame:
    """Add each visitor's `segment`. Segments are numbered from 0 in descending order of size."""
    if not segments:
        return method_shares.withColumn("segment", F.lit(None).cast("int"))
    nearest_index = _nearest_centroid([segment.anchor for segment in segments])["index"]
    return method_shares.withColumn(
        "segment", F.lit(_rank_segments_by_size(segments))[nearest_index]
    )


def summarize_segments(method_shares: DataFrame, segments: list[Segment]) -> DataFrame:
    """Return the size and centroid of each segment."""
    rows = (
        (segment_id, s.users, *s.centre)
        for segment_id, s in zip(_rank_segments_by_size(segments), segments)
    )
    centroid_schema = ", ".join(f"{name} double" for name in SHARE_COLUMNS.values())
    return create_small_dataframe(
        method_shares.sparkSession, rows, f"segment int, users long, {centroid_schema}"
    )


def _aggregate_clusters(
    points: DataFrame, centroids: list[ShareVector]
) -> list[Segment]:
    """Assign each point to its nearest centroid and return the non-empty clusters."""
    weighted_means = (
        F.expr(f"sum({name} * count) / sum(count)") for name in SHARE_COLUMNS.values()
    )
    clusters = (
        points.groupBy(_nearest_centroid(centroids)["index"])
        .agg(F.sum("count"), *weighted_means)
        .collect()
    )
    return [
        Segment(centroids[index], users, tuple(mean))
        for index, users, *mean in sorted(clusters)
    ]


def _find_farthest_point(
    points: DataFrame, centroids: list[ShareVector]
) -> ShareVector:
    distance_and_point = F.struct(
        _nearest_centroid(centroids)["distance"], *SHARE_COLUMNS.values()
    )
    return tuple(points.agg(F.max(distance_and_point)).first()[0][1:])


def _nearest_centroid(centroids: list[ShareVector]) -> Column:
    """Return a struct with the squared `distance` to the nearest centroid and its `index`."""
    distances = []
    for index, centroid in enumerate(centroids):
        squared_diffs = (
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(SHARE_COLUMNS.values(), centroid)
        )
        distances.append(
            F.expr(f"struct({' + '.join(squared_diffs)} AS distance, {index} AS index)")
        )
    return F.array_min(F.array(*distances))


def _rank_segments_by_size(segments: list[Segment]) -> list[int]:
    by_size = sorted(segments, key=lambda segment: -segment.users)
    return [by_size.index(segment) for segment in segments]
