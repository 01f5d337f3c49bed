"""Farthest-pair (diameter) search within each cluster, avoiding an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.geometry import (
    ROUNDING_TOLERANCE,
    ClusterCentres,
    groups,
    row_distances,
    squared_distances,
    to_numpy,
)
from reeltone.functions.vectors import apply_numpy_udf
from reeltone.operators.cluster.assignment import with_distance_to_own_centre
from reeltone.operators.cluster.model_table import ModelTable
from reeltone.operators.cluster.summaries import compute_cluster_moments
from reeltone.operators.cluster.tiles import apply_in_tiles, choose_tile_side
from reeltone.operators.ordering import top_n_per_group
from reeltone.sources.scratch import cached, materialize, create_small_dataframe

PAIR_SCHEMA = "cluster_id int, one bigint, other bigint, diameter double"
# Maximum number of balls per cluster. Larger shells get larger balls that span several tiles.
MAX_PIVOTS = 512
NO_BALL = -1


@dataclass(frozen=True)
class _FarthestMembers(ModelTable):
    SCHEMA = "cluster_id int, track_id bigint, distance double, features array<double>"

    cluster_id: np.ndarray
    track_id: np.ndarray
    distance: np.ndarray
    features: np.ndarray


def find_farthest_pairs(members: DataFrame, accuracy: float = 1.0) -> DataFrame:
    """Return each cluster's size ``n``, farthest pair ``track_a`` <= ``track_b`` and ``diameter``.

    ``diameter`` is the distance between the pair. It is at least ``accuracy`` times the true
    diameter, and exact when ``accuracy`` is 1.

    Two linear scans give a lower bound: find the member farthest from the mean, then the member
    farthest from that one. By the triangle inequality, the distance between two members can only
    exceed a bound if the sum of their distances from the mean does. This prunes each cluster to
    a thin outer shell, which is searched in tiles. A lower accuracy gives a thinner shell.

    A shell that spans several tiles is first partitioned into balls. A member is compared only
    with balls whose maximum possible distance from it exceeds the bound, which prunes whole tiles.
    """
    if not 0 < accuracy <= 1:
        raise ValueError(f"accuracy must be above 0 and at most 1, not {accuracy}")
    spark = members.sparkSession
    with cached(members.select("cluster_id", "track_id", "features")) as members:
        moments = compute_cluster_moments(members)
        # Opposite tie-breaks select two different tracks even if all vectors are identical.
        endpoint_a = _find_farthest_members(members, moments.means(), lowest_id=True)
        endpoint_b = _find_farthest_members(
            members,
            ClusterCentres(endpoint_a.cluster_id, endpoint_a.features),
            lowest_id=False,
        )
        bounds_df = create_small_dataframe(
            spark,
            "cluster_id int, n bigint, radius double, bound double",
            *(
                moments.cluster_id,
                moments.n,
                endpoint_a.distance,
                endpoint_b.distance / accuracy,
            ),
        )
        shell = materialize(
            with_distance_to_own_centre(members, moments.means())
            .join(F.broadcast(bounds_df), "cluster_id")
            .filter(F.col("distance") + F.col("radius") > F.col("bound"))
            .groupBy("cluster_id", "features")
            .agg(
                F.min("track_id").alias("track_id"),
                F.max(2 * F.col("distance") > F.col("bound")).alias("is_outer"),
            )
        )

    initial_pairs = create_small_dataframe(
        spark,
        PAIR_SCHEMA,
        endpoint_a.cluster_id,
        endpoint_a.track_id,
        endpoint_b.track_id,
        endpoint_b.distance,
    )
    bounds = dict(
        zip(endpoint_b.cluster_id.tolist(), endpoint_b.distance / accuracy, strict=True)
    )
    tile_pairs = apply_in_tiles(
        *partition_into_balls(shell, bounds), "ball", _farthest_in_tile, PAIR_SCHEMA
    )
    endpoint_cols = F.least("one", "other").alias("track_a"), F.greatest(
        "one", "other"
    ).alias("track_b")
    return (
        initial_pairs.unionByName(tile_pairs)
        .groupBy("cluster_id")
        .agg(F.max(F.struct("diameter", *endpoint_cols)).alias("best"))
        .join(F.broadcast(bounds_df), "cluster_id")
        .select("cluster_id", "n", "best.track_a", "best.track_b", "best.diameter")
    )


def partition_into_balls(
    shell: DataFrame, bounds: Mapping[int, float]
) -> tuple[DataFrame, DataFrame]:
    """Return the outer members with their ``ball``, and all members replicated per candidate ball.

    Any two members that are farther apart than their cluster's bound share a ``ball`` key across
    the two DataFrames.
    """
    outer = shell.filter("is_outer")
    pivot_cluster_ids, pivots = _sample_pivots(shell)
    if not len(pivot_cluster_ids):
        return tuple(
            df.withColumn("ball", F.col("cluster_id")) for df in (outer, shell)
        )

    def find_nearest_pivot(cluster_ids: np.ndarray, features: np.ndarray) -> np.ndarray:
        ball_ids = np.empty(len(cluster_ids), np.int32)
        for row_indices in groups(cluster_ids):
            pivot_indices = np.flatnonzero(
                pivot_cluster_ids == cluster_ids[row_indices[0]]
            )
            ball_ids[row_indices], _ = ClusterCentres(
                pivot_indices, pivots[pivot_indices]
            ).nearest(features[row_indices])
        return ball_ids

    ball_col = apply_numpy_udf(find_nearest_pivot, "int", "cluster_id", "features")
    outer = materialize(outer.withColumn("ball", ball_col))
    ball_members = outer.selectExpr("ball AS cluster_id", "track_id", "features")
    centres = compute_cluster_moments(ball_members).means()
    radii = _find_farthest_members(ball_members, centres, lowest_id=True).distance

    def find_candidate_balls(
        cluster_ids: np.ndarray, min_ball_ids: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        candidates = np.full(
            (len(cluster_ids), np.unique_counts(pivot_cluster_ids).counts.max()),
            NO_BALL,
            np.int32,
        )
        for row_indices in groups(cluster_ids):
            ball_indices = np.flatnonzero(
                pivot_cluster_ids[centres.ids] == cluster_ids[row_indices[0]]
            )
            if len(ball_indices):
                balls = ClusterCentres(
                    centres.ids[ball_indices], centres.points[ball_indices]
                )
                max_distances = (
                    balls.distances(features[row_indices]) + radii[ball_indices]
                ) * (1 + ROUNDING_TOLERANCE)
                # Two outer members only need to be compared in the ball with the higher ID.
                is_candidate = (max_distances > bounds[cluster_ids[row_indices[0]]]) & (
                    balls.ids >= min_ball_ids[row_indices, None]
                )
                candidates[row_indices, : len(ball_indices)] = np.where(
                    is_candidate, balls.ids, NO_BALL
                )
        return candidates

    members = outer.unionByName(
        shell.filter("NOT is_outer").withColumn("ball", F.lit(NO_BALL))
    )
    candidate_balls = apply_numpy_udf(
        find_candidate_balls, "array<int>", "cluster_id", "ball", "features"
    )
    candidates_df = materialize(
        members.withColumn("ball", F.array_remove(candidate_balls, NO_BALL))
    )
    return outer, candidates_df.withColumn("ball", F.explode("ball"))


def _sample_pivots(shell: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sample about one outer member per tile and return their cluster IDs and vectors.

    Returns empty arrays if every cluster's outer members fit in a single tile.
    """
    spark = shell.sparkSession
    sizes = (
        shell.groupBy("cluster_id").agg(F.count_if("is_outer"), F.count("*")).toArrow()
    )
    cluster_ids, n_outer, n_members = map(to_numpy, sizes.columns)
    rows_per_ball = choose_tile_side(spark, n_outer.astype(float) @ n_members)
    n_balls = np.minimum(-(-n_outer // rows_per_ball), MAX_PIVOTS)
    if n_balls.max(initial=0) <= 1:
        return np.zeros(0), np.zeros(0)
    sort_keys = [F.xxhash64("track_id"), "track_id"]
    sampled_df = top_n_per_group(
        shell.filter("is_outer"), ["cluster_id"], sort_keys, int(n_balls.max())
    )
    quotas = F.broadcast(
        create_small_dataframe(spark, "cluster_id int, quota int", cluster_ids, n_balls)
    )
    pivots = (
        sampled_df.join(quotas, "cluster_id")
        .filter("rank <= quota")
        .toArrow()
        .sort_by("track_id")
    )
    return to_numpy(pivots["cluster_id"]), to_numpy(pivots["features"])


def _find_farthest_members(
    members: DataFrame, origins: ClusterCentres, lowest_id: bool
) -> _FarthestMembers:
    """Find the member of each cluster that is farthest from that cluster's point in ``origins``.

    Ties go to the lowest ``track_id`` if ``lowest_id`` is true, and to the highest otherwise.
    """

    def compute_distances(
        cluster_ids: np.ndarray, track_ids: np.ndarray, features: np.ndarray
    ) -> _FarthestMembers:
        return _FarthestMembers(
            cluster_ids,
            track_ids,
            row_distances(features, origins.of(cluster_ids)),
            features,
        )

    def keep_farthest(candidates: _FarthestMembers) -> _FarthestMembers:
        farthest_indices = []
        for row_indices in groups(candidates.cluster_id):
            tied_indices = row_indices[
                candidates.distance[row_indices]
                == candidates.distance[row_indices].max()
            ]
            farthest_indices.append(
                tied_indices[
                    candidates.track_id[tied_indices].argsort()[0 if lowest_id else -1]
                ]
            )
        return candidates.take(np.array(farthest_indices, dtype=int))

    return _FarthestMembers.aggregate(members, compute_distances, keep_farthest)


def _farthest_in_tile(outer: pa.Table, shell: pa.Table) -> pa.Table:
    outer_vectors = to_numpy(outer["features"])
    shell_vectors = to_numpy(shell["features"])
    farthest_indices = np.concatenate(
        [
            block.squared.argmax(axis=1)
            for block in squared_distances(outer_vectors, shell_vectors)
        ]
    )
    distances = row_distances(outer_vectors, shell_vectors[farthest_indices])
    best_index = [distances.argmax()]
    return pa.table(
        {
            "cluster_id": outer["cluster_id"].take(best_index),
            "one": outer["track_id"].take(best_index),
            "other": shell["track_id"].take(farthest_indices[best_index]),
            "diameter": distances[best_index],
        }
    )
