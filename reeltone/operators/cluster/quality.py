"""Cluster quality metrics: compactness, separation and outlier scores."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltone.functions.numeric import rounded_sort_key, zero_if_tiny
from reeltone.functions.vectors import apply_numpy_udf
from reeltone.operators.cluster.assignment import with_distance_to_own_centre
from reeltone.operators.cluster.diameter import find_farthest_pairs
from reeltone.operators.cluster.silhouette import (
    LANDMARKS_PER_CLUSTER,
    estimated_silhouettes,
)
from reeltone.operators.cluster.summaries import compute_cluster_moments
from reeltone.sources.scratch import create_small_dataframe

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
ALL_CLUSTERS_ID = -1
DISTANCE_EPSILON = 1e-6


def density(n: Column, radius: Column) -> Column:
    """Return ``n / (pi * radius**2)`` regardless of dimensionality, or null if the radius is 0."""
    return F.try_divide(n, F.pi() * radius * radius)


def radius_and_density(members: DataFrame) -> DataFrame:
    """Compute each cluster's ``n``, ``radius`` from the centroid, farthest member and densities."""
    distances = with_distance_to_own_centre(
        members, compute_cluster_moments(members).means()
    )
    farthest_first = F.struct(
        -rounded_sort_key(F.col("distance"), decimals=6), "track_id"
    )
    return (
        distances.groupBy("cluster_id")
        .agg(
            F.count("*").alias("n"),
            F.max("distance").alias("radius"),
            F.min(farthest_first)["track_id"].alias("farthest_track_id"),
        )
        .withColumn("density", density(F.col("n"), F.col("radius")))
        .withColumn("mean_density", F.avg("density").over(Window.partitionBy()))
    )


def compute_quality_metrics(
    members: DataFrame, n_landmarks: int = LANDMARKS_PER_CLUSTER
) -> DataFrame:
    """Compute each cluster's ``n``, ``radius``, ``diameter``, ``density`` and ``silhouette``.

    The silhouette is estimated from about ``n_landmarks`` landmarks per cluster; the other metrics
    are exact. A radius or diameter below ``DISTANCE_EPSILON`` is treated as 0.
    """
    radius, diameter = (
        zero_if_tiny(F.col(name), DISTANCE_EPSILON) for name in ("radius", "diameter")
    )
    return (
        radius_and_density(members)
        .join(find_farthest_pairs(members).drop("n"), "cluster_id")
        .join(estimated_silhouettes(members, n_landmarks).drop("n"), "cluster_id")
        .withColumns({"radius": radius, "diameter": diameter})
        .withColumn("density", density(F.col("n"), F.col("radius")))
        .select("cluster_id", "n", "radius", "diameter", "density", "silhouette")
    )


def compute_separation(members: DataFrame) -> DataFrame:
    """Compute each cluster's ``scatter`` and most overlapping cluster, and the Davies-Bouldin index.

    The ``overlap`` of two clusters is the sum of their scatters divided by their centroid distance.
    """
    means = compute_cluster_moments(members).means()
    clusters = sorted(
        with_distance_to_own_centre(members, means)
        .groupBy("cluster_id")
        .agg(F.count("*").alias("n"), F.avg("distance").alias("scatter"))
        .collect()
    )
    rows = []
    for cluster, distances in zip(clusters, means.distances(means.points), strict=True):
        candidates = [
            (other.cluster_id, (cluster.scatter + other.scatter) / distance)
            for other, distance in zip(clusters, distances, strict=True)
            if distance > 0
        ]
        rows.append(
            (
                *cluster,
                *max(
                    candidates, key=lambda candidate: candidate[1], default=(None, None)
                ),
            )
        )
    schema = "cluster_id int, n bigint, scatter double, rival_id int, overlap double"
    overlaps = create_small_dataframe(
        members.sparkSession, schema, *zip(*rows, strict=True)
    )
    return overlaps.withColumn(
        "davies_bouldin", F.avg("overlap").over(Window.partitionBy())
    )


def variance_scaled_scores(members: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Compute each member's distance to its centroid, scaled by the cluster's standard deviations.

    ``score`` covers the ``n_dims`` dimensions that vary within the cluster, so it is typically
    about ``sqrt(n_dims)``. ``is_outlier`` flags scores above ``threshold`` times that value.
    """
    moments = compute_cluster_moments(members)
    ids = moments.cluster_id
    means = moments.mean
    scales = moments.scales()
    n_dims = moments.varies().sum(axis=-1)

    def score(
        cluster_id: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.searchsorted(ids, cluster_id)
        return n_dims[rows], np.linalg.norm(
            (features - means[rows]) / scales[rows], axis=1
        )

    score_col = apply_numpy_udf(
        score, "struct<n_dims: int, score: double>", "cluster_id", "features"
    )
    return (
        members.select("track_id", "cluster_id", score_col.alias("scored"))
        .select("track_id", "cluster_id", "scored.*")
        .withColumn("is_outlier", F.col("score") > threshold * F.sqrt("n_dims"))
    )


def distance_quantiles(
    flagged: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Compute the size, outlier count and approximate ``distance`` quantiles of each cluster.

    The rollup row over all clusters has ``cluster_id`` -1.
    """
    estimates = F.percentile_approx(
        "distance", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        flagged.rollup("cluster_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if("is_outlier").alias("n_outliers"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
        .fillna({"cluster_id": ALL_CLUSTERS_ID})
    )
