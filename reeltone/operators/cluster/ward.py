"""Scalable approximate Ward clustering.

Exact Ward clustering (:mod:`reeltone.operators.cluster.ward_tree`) needs all pairwise distances.
Here, as in BIRCH (Zhang et al., 1996), Spark first reduces the vectors to a configurable number
of small, tight *leaves*. Ward's criterion depends only on sizes and means, so merging the leaf
summaries is exact. The only approximation is that a leaf is never split.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from reeltone.functions.geometry import ClusterCentres, AssignmentRule
from reeltone.operators.cluster import merging
from reeltone.operators.cluster.assignment import assign_clusters, rebase_rule_distances
from reeltone.operators.cluster.kmeans import refine_centres
from reeltone.operators.cluster.seeding import sample_distinct
from reeltone.operators.cluster.summaries import ClusterSummaries, summarize_clusters

NUM_LEAVES = 384
LEAF_PASSES = 1


@dataclass(frozen=True)
class Hierarchy:
    """Leaf clusters and their cluster labels at every level of the Ward hierarchy."""

    leaves: ClusterCentres
    summaries: ClusterSummaries
    levels: dict[int, np.ndarray]

    @classmethod
    def build(
        cls, vectors: DataFrame, max_k: int, n_leaves: int = NUM_LEAVES
    ) -> Hierarchy:
        """Build a hierarchy that can be cut into ``max_k`` clusters, given enough distinct vectors.

        It has ``max(n_leaves, 2 * max_k)`` leaves. Half are seeded with random vectors, and half
        with vectors far from those. More leaves approximate exact Ward clustering more closely,
        at a proportional cost per vector.
        """
        n_leaves = max(n_leaves, 2 * max_k)
        random_seeds = sample_distinct(vectors, (n_leaves + 1) // 2)
        distant_seeds = sample_distinct(
            vectors, n_leaves // 2, far_from=ClusterCentres.numbered(random_seeds)
        )
        initial_centres = ClusterCentres.numbered([*random_seeds, *distant_seeds])
        leaves = refine_centres(vectors, initial_centres, LEAF_PASSES)
        summaries = summarize_clusters(vectors, leaves.nearest)
        if len(summaries) < min(max_k, len(initial_centres)):
            # Refinement emptied too many leaves; each initial centre has at least its seed vector.
            leaves = initial_centres
            summaries = summarize_clusters(vectors, initial_centres.nearest)
        return cls(
            leaves,
            summaries,
            merging.compute_merge_levels(summaries, 1, merging.ward_linkage),
        )

    @property
    def most_clusters(self) -> int:
        return len(self.summaries)

    def cut(self, k: int) -> np.ndarray:
        """Return each leaf's zero-based cluster id for ``min(k, most_clusters)`` clusters."""
        return merging.to_consecutive_ids(self.levels[min(k, self.most_clusters)])

    def nested_cuts(
        self, vectors: DataFrame, ks: Sequence[int]
    ) -> tuple[DataFrame, np.ndarray]:
        """Return ``vectors`` with their finest-cut ``cluster_id``, and its mapping to each cut."""
        _, representative_leaves = np.unique(self.cut(max(ks)), return_index=True)
        members = assign_clusters(vectors, self.rule(max(ks))).drop("distance")
        return members, np.array([self.cut(k)[representative_leaves] for k in ks])

    def rule(self, k: int) -> AssignmentRule:
        """Return the assignment rule for the cut at ``k``, with distances to the cluster means."""
        leaves = self.leaves
        leaf_ids = self.summaries.cluster_id
        cluster_ids = self.cut(k)

        def assign_by_leaf(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            ids, distances = leaves.nearest(vectors)
            return cluster_ids[np.searchsorted(leaf_ids, ids)], distances

        return rebase_rule_distances(
            assign_by_leaf, self.summaries.relabelled(cluster_ids).means()
        )
