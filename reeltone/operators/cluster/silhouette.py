"""Silhouette scores (Rousseeuw, 1987) using Euclidean distance.

MLlib's evaluator uses squared distances, which is a different metric. A silhouette needs only
each member's *summed* distance to each cluster, so member pairs are never materialized as rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.geometry import (
    groups,
    mutual_distance_sums,
    to_arrow,
    to_numpy,
    weighted_distance_sums,
)
from reeltone.functions.vectors import apply_numpy_udf
from reeltone.operators.cluster.assignment import with_distance_to_own_centre
from reeltone.operators.cluster.summaries import ClusterMoments, compute_cluster_moments
from reeltone.operators.cluster.tiles import apply_to_upper_triangle
from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.scratch import cached, materialize

LANDMARKS_PER_CLUSTER = 400
SUMS_SCHEMA = "first_id bigint, sums array<double>"


def compute_silhouettes(
    sums: np.ndarray, labels: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute silhouette scores from each member's distance ``sums`` to every cluster.

    ``labels`` gives the column of each member's own cluster. The score is 0 for a singleton
    cluster, if there is no other cluster, or if the intra- and inter-cluster distances are both 0.
    """
    rows = np.arange(len(labels))
    intra_distance = sums[rows, labels] / np.maximum(sizes[labels] - 1, 1)
    mean_distances = sums / sizes
    mean_distances[rows, labels] = np.inf
    inter_distance = mean_distances.min(axis=1)
    denominator = np.maximum(intra_distance, inter_distance)
    is_defined = (sizes[labels] > 1) & (denominator > 0) & np.isfinite(denominator)
    return np.divide(
        inter_distance - intra_distance,
        denominator,
        out=np.zeros(len(labels)),
        where=is_defined,
    )


def exact_silhouettes(members: DataFrame) -> DataFrame:
    """Compute the exact ``silhouette`` of every member and the overall ``mean_silhouette``.

    The computation is inherently quadratic. It is distributed over tiles of bounded size, where the
    distance between each pair of distinct vectors is computed once and counted for both. A tile
    returns one row of sums per vector, and duplicate vectors in a cluster share their score.
    """
    dedup_key = F.struct(
        "cluster_id", F.xxhash64("features"), F.hash("features")
    ).alias("content")
    members = materialize(members.select("track_id", dedup_key, "features"))
    counts = members.groupBy("content.cluster_id").count().collect()
    ids, sizes = np.array(sorted(counts)).reshape(-1, 2).T

    def unpack_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        one_hot = to_numpy(block["cluster_id"])[:, None] == ids
        return (
            to_numpy(block["features"]),
            one_hot * to_numpy(block["n_rows"]).astype(float)[:, None],
        )

    def compute_partial_sums(left: pa.Table, right: pa.Table | None) -> pa.Table:
        if right is None:
            vectors, weights = unpack_block(left)
            combined = left
            sums = weighted_distance_sums(vectors, vectors, weights)
        else:
            combined = pa.concat_tables([left, right])
            sums = np.concatenate(
                mutual_distance_sums(*unpack_block(left), *unpack_block(right))
            )
        return combined.select(["first_id"]).append_column("sums", to_arrow(sums))

    def score(sums: np.ndarray, cluster_id: np.ndarray) -> np.ndarray:
        return compute_silhouettes(sums, np.searchsorted(ids, cluster_id), sizes)

    distinct = materialize(
        members.groupBy("content", "content.cluster_id", "features").agg(
            F.min("track_id").alias("first_id"), F.count("*").alias("n_rows")
        )
    )
    totals = F.array(*(F.sum(F.col("sums")[column]) for column in range(len(ids))))
    scores = SkewAwareLookup.counted(
        apply_to_upper_triangle(
            distinct.drop("content"), "first_id", compute_partial_sums, SUMS_SCHEMA
        )
        .groupBy("first_id")
        .agg(totals.cast("array<double>").alias("sums"))
        .join(distinct.drop("features"), "first_id")
        .withColumn(
            "silhouette", apply_numpy_udf(score, "double", "sums", "cluster_id")
        )
        .select("content", "cluster_id", "n_rows", "silhouette"),
        "content",
    )
    ((mean,),) = scores.table.selectExpr(
        "sum(silhouette * n_rows) / sum(n_rows)"
    ).collect()
    return scores.attach(members.drop("features")).select(
        "track_id",
        "cluster_id",
        "silhouette",
        F.lit(mean).cast("double").alias("mean_silhouette"),
    )


@dataclass(frozen=True)
class Landmarks:
    """A bounded, weighted sample of each cluster, used to estimate distances to its members.

    This makes silhouettes linear in the number of members. Following Altieri et al. (2021), the
    sampling probability grows with a member's distance from its centroid, so the few distant
    points that strongly affect a mean distance are not missed. A cluster no larger than the
    sample size is included in full.
    """

    points: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(
        cls,
        members: DataFrame,
        moments: ClusterMoments,
        size: int = LANDMARKS_PER_CLUSTER,
    ) -> Landmarks:
        """Sample between ``size`` and ``2 * size`` landmarks per cluster, on average."""
        with_distance = with_distance_to_own_centre(members, moments.means())
        distances = materialize(
            with_distance.select("track_id", "cluster_id", "distance")
        )
        cluster_stats = distances.groupBy("cluster_id").agg(
            F.count("*").alias("n"), F.avg("distance").alias("scatter")
        )
        relative_distance = F.coalesce(F.try_divide("distance", "scatter"), F.lit(1.0))
        probability = F.least(
            size * F.greatest("remoteness", F.lit(1.0)) / F.col("n"), F.lit(1.0)
        )
        sampled = (
            distances.join(F.broadcast(cluster_stats), "cluster_id")
            .withColumn("remoteness", relative_distance)
            .withColumn("chance", probability)
            .filter(F.xxhash64("track_id") / 2.0**64 + 0.5 <= F.col("chance"))
        )
        landmarks = members.select("track_id", "features").join(
            F.broadcast(sampled), "track_id"
        )
        table = landmarks.select(
            "cluster_id", "remoteness", "chance", "features"
        ).toArrow()
        ids, relative_distance, probability, points = map(to_numpy, table.columns)

        weights = np.zeros((len(points), len(moments)))
        for column, (rows, n) in enumerate(zip(groups(ids), moments.n, strict=True)):
            weights[rows, column] = _calibrate_weights(
                1 / probability[rows], relative_distance[rows], n
            )
        return cls(points, weights)

    def distance_sums(self, vectors: np.ndarray) -> np.ndarray:
        """Estimate each vector's summed distance to the members of each cluster."""
        return weighted_distance_sums(vectors, self.points, self.weights)


def estimated_silhouettes(
    members: DataFrame, size: int = LANDMARKS_PER_CLUSTER
) -> DataFrame:
    """Compute each cluster's ``n`` and mean ``silhouette``, scoring all members against landmarks."""
    with cached(members) as cached_members:
        moments = compute_cluster_moments(cached_members)
        landmarks = Landmarks.draw(cached_members, moments, size)
        ids = moments.cluster_id
        sizes = moments.n

    def score(cluster_id: np.ndarray, features: np.ndarray) -> np.ndarray:
        labels = np.searchsorted(ids, cluster_id)
        return compute_silhouettes(landmarks.distance_sums(features), labels, sizes)

    return (
        members.withColumn(
            "score", apply_numpy_udf(score, "double", "cluster_id", "features")
        )
        .groupBy("cluster_id")
        .agg(F.count("*").alias("n"), F.avg("score").alias("silhouette"))
    )


def _calibrate_weights(
    weights: np.ndarray, relative_distance: np.ndarray, n: int
) -> np.ndarray:
    """Adjust sampling weights to match the cluster's size and total relative distance, both ``n``.

    Landmarks sampled with probability 1 keep their weight of 1.
    """
    covariates = np.stack([np.ones_like(relative_distance), relative_distance])
    scaled_covariates = covariates * (weights - 1)
    correction = np.linalg.lstsq(
        scaled_covariates @ covariates.T, n - covariates @ weights, rcond=1e-10
    )[0]
    return weights + correction @ scaled_covariates
