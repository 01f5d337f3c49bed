"""Selection of the number of clusters by scoring the cuts of a single Ward hierarchy."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltone.functions.geometry import row_distances
from reeltone.functions.vectors import apply_numpy_udf
from reeltone.operators.cluster.merging import to_consecutive_ids
from reeltone.operators.cluster.quality import density
from reeltone.operators.cluster.silhouette import (
    LANDMARKS_PER_CLUSTER,
    Landmarks,
    compute_silhouettes,
)
from reeltone.operators.cluster.summaries import compute_cluster_moments
from reeltone.operators.cluster.ward import NUM_LEAVES, Hierarchy
from reeltone.operators.cluster.ward_tree import WardTree
from reeltone.sources.scratch import cached, materialize, create_small_dataframe

K_RANGE = range(8, 17)
CRITERIA = ("mean_density", "silhouette", "last_cluster")
_CLUSTERS_SCHEMA = (
    "k int, cluster_id int, n bigint, radius double, sse double, score_sum double"
)


def score_cuts(
    vectors: DataFrame,
    ks: Iterable[int] = K_RANGE,
    criterion: str = "mean_density",
    leaves: int = NUM_LEAVES,
    landmarks: int = LANDMARKS_PER_CLUSTER,
    exact: bool = False,
) -> DataFrame:
    """Return ``n``, ``radius``, ``sse`` and ``density`` per cluster for each cluster count ``k``.

    Each row also includes its cut's ``mean_density`` and estimated ``silhouette``. ``is_best``
    flags the cut that scores highest on ``criterion``, with ties going to the smallest ``k``.
    A ``k`` is skipped only if it exceeds the number of distinct vectors. More hierarchy ``leaves``
    and more ``landmarks`` per cluster improve the accuracy of the cuts and their silhouettes.
    With ``exact``, the cuts come from the exact Ward tree, which has quadratic cost.

    ``last_cluster`` is a legacy criterion, kept for comparison. It selects the largest k whose
    last cluster has below-average density, treating a radius of 0 as infinite density.
    """
    if criterion not in CRITERIA:
        raise ValueError(f"criterion must be one of {CRITERIA}, not {criterion!r}")
    with cached(vectors.select("track_id", "features")) as vectors:
        ks = sorted(set(ks))
        if exact:
            hierarchy = WardTree.build(vectors)
        else:
            hierarchy = Hierarchy.build(vectors, max(ks, default=1), leaves)
        ks = [k for k in ks if k <= hierarchy.most_clusters]
        if ks:
            metrics_df = _compute_cut_metrics(
                *hierarchy.nested_cuts(vectors, ks), ks, landmarks
            )
        else:
            metrics_df = create_small_dataframe(vectors.sparkSession, _CLUSTERS_SCHEMA)

    cut_window = Window.partitionBy("k")
    global_window = Window.partitionBy()
    return (
        metrics_df.coalesce(1)
        .withColumn("density", density(F.col("n"), F.col("radius")))
        .withColumn("mean_density", F.avg("density").over(cut_window))
        .withColumn(
            "silhouette",
            F.sum("score_sum").over(cut_window) / F.sum("n").over(cut_window),
        )
        .withColumn("merit", _criterion_score(criterion))
        .withColumn(
            "is_best", F.col("k").eqNullSafe(F.max_by("k", "merit").over(global_window))
        )
        .drop("score_sum", "merit")
    )


def _criterion_score(criterion: str) -> Column:
    """Return a score that is highest on a row of the best cut, and null on ineligible rows."""
    k = F.col("k")
    if criterion == "last_cluster":
        has_zero_radius_cluster = F.min("radius").over(Window.partitionBy(k)) == 0
        mean_density = F.when(has_zero_radius_cluster, np.inf).otherwise(
            F.col("mean_density")
        )
        return F.when(
            (F.col("cluster_id") == k - 1) & (F.col("density") < mean_density), k
        )
    return F.when(F.isnotnull(criterion), F.struct(F.col(criterion), -k))


def _compute_cut_metrics(
    members: DataFrame, cut_labels: np.ndarray, ks: list[int], n_landmarks: int
) -> DataFrame:
    """Compute per-cluster metrics for every cut.

    The cuts are nested, so the means and distance sums of the finest cut are reused for all.
    """
    parent_maps = list(map(to_consecutive_ids, cut_labels))
    with cached(members) as members:
        fine_moments = compute_cluster_moments(members)
        landmarks = Landmarks.draw(members, fine_moments, n_landmarks)
        cuts = [
            (parent_map, fine_moments.relabelled(parent_map))
            for parent_map in parent_maps
        ]

        def score_members(
            fine_ids: np.ndarray, features: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            fine_sums = landmarks.distance_sums(features)
            cut_results = []
            for parent_map, moments in cuts:
                cluster_ids = parent_map[fine_ids]
                sums = fine_sums @ np.eye(len(moments))[parent_map]
                distance = row_distances(features, moments.mean[cluster_ids])
                cut_results.append(
                    (
                        cluster_ids,
                        distance,
                        compute_silhouettes(sums, cluster_ids, moments.n),
                    )
                )
            return tuple(map(np.column_stack, zip(*cut_results, strict=True)))

        result_type = (
            "struct<ids: array<int>, distances: array<double>, scores: array<double>>"
        )
        distance = F.get("cuts.distances", "place")
        return materialize(
            members.select(
                apply_numpy_udf(
                    score_members, result_type, "cluster_id", "features"
                ).alias("cuts")
            )
            .select("cuts", F.posexplode("cuts.ids").alias("place", "cluster_id"))
            .groupBy(F.get(F.lit(ks), "place").alias("k"), "cluster_id")
            .agg(
                F.count("*").alias("n"),
                F.max(distance).alias("radius"),
                F.sum(distance * distance).alias("sse"),
                F.sum(F.get("cuts.scores", "place")).alias("score_sum"),
            )
        )
