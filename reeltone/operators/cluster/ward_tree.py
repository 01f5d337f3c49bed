"""Distributed exact Ward hierarchy, represented as a table of merges.

Vectors are deduplicated first, so many identical vectors cost no more to cluster than one. The
remaining merges come from :mod:`reeltone.operators.cluster.ward_rounds` and are ordered by cost.
See :mod:`reeltone.operators.cluster.ward` for a linear-time approximation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.numeric import total
from reeltone.operators.cluster.assignment import with_distance_to_own_centre
from reeltone.operators.cluster.summaries import compute_cluster_moments
from reeltone.operators.cluster.ward_rounds import MERGE_COLUMNS, compute_merges
from reeltone.operators.components import connected_components
from reeltone.operators.ordering import with_row_index
from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.scratch import materialize_with_metrics, create_small_dataframe


@dataclass(frozen=True)
class WardTree:
    """A Ward dendrogram: all merges, each with ``k``, the number of clusters remaining after it.

    A cluster's id is its lowest track id. The cost of a merge is the increase in squared error,
    with ties broken by lowest ``left_id``, then lowest ``right_id``. Vectors that merge at zero
    cost are merged one at a time into the lowest id in their group. Only cuts into at most
    ``most_clusters`` clusters keep all such groups intact.
    """

    merges: DataFrame
    n_vectors: int
    most_clusters: int
    root_id: int | None

    @classmethod
    def build(cls, vectors: DataFrame) -> WardTree:
        """Build the tree. ``vectors`` must have unique track ids and be cheap to read twice."""
        clusters, (n_clusters, n_vectors, root_id) = materialize_with_metrics(
            vectors.groupBy("features").agg(
                F.min("track_id").alias("id"), F.count("*").alias("n")
            ),
            F.count("*"),
            total("n"),
            F.min("id"),
        )
        is_zero_cost = F.col("cost") == 0
        merges, (n_zero_cost,) = materialize_with_metrics(
            compute_merges(clusters, n_clusters), F.count_if(is_zero_cost)
        )
        if n_zero_cost or n_clusters < n_vectors:
            duplicate_pairs = _find_duplicate_vectors(vectors, clusters)
            if n_zero_cost:
                edges = duplicate_pairs.union(
                    merges.filter(is_zero_cost).select("left_id", "right_id")
                )
                components = connected_components(edges, "left_id", "right_id")
                duplicate_pairs = components.filter("component < node").toDF(
                    "right_id", "left_id"
                )
            merges = _build_sequential_merges(duplicate_pairs).unionByName(
                merges.filter(~is_zero_cost)
            )
        indexed_merges = with_row_index(merges, ["cost", "left_id", "right_id"])
        merges_with_k = indexed_merges.select(
            (n_vectors - 1 - F.col("position")).alias("k"), *MERGE_COLUMNS
        )
        return cls(merges_with_k, n_vectors, n_clusters - n_zero_cost, root_id)

    def nested_cuts(
        self, df: DataFrame, ks: Sequence[int]
    ) -> tuple[DataFrame, np.ndarray]:
        """Cut the tree at each of ``ks``, none of which may exceed the number of vectors.

        Returns ``df`` with its ``cluster_id`` in the finest cut, numbered from 0 in order of
        lowest track id, and a matrix with one row per cut that maps each of those clusters to
        the id of the cluster containing it.
        """
        max_k = max(ks)
        top_merges = (
            self.merges.filter(F.col("k") < max_k)
            .select("k", "left_id", "right_id")
            .collect()
        )
        ancestor_ids = {
            max_k: np.sort([self.root_id, *(merge.right_id for merge in top_merges)])
        }
        for k, left_id, right_id in sorted(top_merges, reverse=True):
            ancestor_ids[k] = np.where(
                ancestor_ids[k + 1] == right_id, left_id, ancestor_ids[k + 1]
            )

        components = connected_components(
            self.merges.filter(F.col("k") >= max_k), "left_id", "right_id"
        )
        schema = "lowest bigint, cluster_id int"
        cluster_id_lookup = create_small_dataframe(
            df.sparkSession, schema, ancestor_ids[max_k], range(max_k)
        )
        members = (
            df.join(components.toDF("track_id", "lowest"), "track_id", "left")
            .withColumn("lowest", F.coalesce("lowest", "track_id"))
            .join(F.broadcast(cluster_id_lookup), "lowest")
        )
        return members.drop("lowest"), np.array([ancestor_ids[k] for k in ks])

    def members(self, vectors: DataFrame, k: int) -> DataFrame:
        """Cut into at most ``k`` clusters, adding ``cluster_id`` and ``distance`` to its mean."""
        if not self.n_vectors:
            return vectors.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})
        members, _ = self.nested_cuts(vectors, [min(k, self.most_clusters)])
        return with_distance_to_own_centre(
            members, compute_cluster_moments(members).means()
        )

    def cuts(self, vectors: DataFrame, ks: Sequence[int]) -> DataFrame:
        """Return each track's ``cluster_id`` for every ``k`` in ``ks`` up to the track count."""
        spark, ks = vectors.sparkSession, sorted(
            {k for k in ks if 0 < k <= self.n_vectors}
        )
        if not ks:
            return create_small_dataframe(
                spark, "k int, track_id bigint, cluster_id bigint"
            )
        members, ancestor_ids = self.nested_cuts(vectors.select("track_id"), ks)
        k_values = np.repeat(ks, ks[-1])
        finest_ids = np.tile(np.arange(ks[-1]), len(ks))
        ancestor_lookup = create_small_dataframe(
            spark,
            "k int, cluster_id int, id bigint",
            k_values,
            finest_ids,
            ancestor_ids.flat,
        )
        assignments = members.join(F.broadcast(ancestor_lookup), "cluster_id")
        return assignments.selectExpr("k", "track_id", "id AS cluster_id")


def _find_duplicate_vectors(vectors: DataFrame, clusters: DataFrame) -> DataFrame:
    """Pair each duplicate track (``right_id``) with the lowest track id that shares its vector."""
    duplicate_groups = clusters.filter("n > 1").selectExpr(
        "features", "id", "n AS n_rows"
    )
    duplicates = SkewAwareLookup.counted(duplicate_groups, "features").attach(
        vectors, spread_by=["track_id"]
    )
    return duplicates.filter("id < track_id").selectExpr(
        "id AS left_id", "track_id AS right_id"
    )


def _build_sequential_merges(pairs: DataFrame) -> DataFrame:
    """Build zero-cost merges that add tracks to their ``left_id`` one by one, for any group size."""
    indexed_pairs = with_row_index(pairs, ["left_id", "right_id"])
    group_offsets = indexed_pairs.groupBy("left_id").agg(
        F.min("position").alias("first"), F.count("*").alias("n_rows")
    )
    merge_exprs = "position - first + 1 AS n_left", "1L AS n_right", "0D AS cost"
    pairs_with_offsets = SkewAwareLookup.counted(group_offsets, "left_id").attach(
        indexed_pairs
    )
    return pairs_with_offsets.selectExpr("left_id", "right_id", *merge_exprs)
