"""One-pass BFR clustering with three sets (Bradley, Fayyad and Reina, 1998).

* A vector close enough to a *main* cluster, relative to that cluster's variances, is added to
  the cluster's summary statistics.
* The remaining vectors are clustered. Tight groups are *compressed* into mini-clusters, which
  then accept vectors by the same criterion.
* Unassigned vectors are *retained* in a Spark table and retried with every later batch.

Finally, main clusters and mini-clusters are merged down to k by Ward's criterion, so a group
that first appears in a late batch can still become a cluster. Any vectors still retained are
assigned to the nearest cluster.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.geometry import UNASSIGNED, AssignmentRule
from reeltone.operators.cluster import merging
from reeltone.operators.cluster.assignment import DEFAULT_NUM_CLUSTERS, assign_clusters
from reeltone.operators.cluster.batches import StagedBatches
from reeltone.operators.cluster.incremental import (
    ClusterState,
    otherwise,
    filter_unassigned,
)
from reeltone.operators.cluster.kmeans import kmeans
from reeltone.operators.cluster.lineage import lineage_table
from reeltone.operators.cluster.seeding import TooFewVectorsError
from reeltone.operators.cluster.summaries import ClusterSummaries, summarize_clusters
from reeltone.sources.scratch import cached
from reeltone.sources.store import OutputStore

logger = logging.getLogger(__name__)

# Prior weight, in pseudo-observations, for shrinking cluster variances towards the pooled ones.
PRIOR_MEMBERS = 20
# Minimum variance per dimension, relative to its squared mean; anything less is rounding error.
VARIANCE_FLOOR = 1e-12


@dataclass(frozen=True)
class ThreeSetClusterer:
    """Clusters batches of vectors, deferring the assignment of those that fit no cluster well.

    A vector is accepted if the root mean square of its z-scores is at most ``acceptance``. A
    group is tight if it has at least ``min_group`` members and its variances average at most
    ``tightness`` times those within the main clusters. If tight groups would exceed
    ``max_mini_clusters``, the smallest stay in the retained table and are retried.
    """

    k: int = DEFAULT_NUM_CLUSTERS
    acceptance: float = 1.25
    tightness: float = 1.5
    min_group: int = 3
    max_mini_clusters: int = 64

    def fit(self, vectors: DataFrame) -> tuple[ClusterSummaries, DataFrame]:
        """Return the final cluster summaries and each vector's ``cluster_id`` and ``route``.

        ``route`` names the vector's final set: ``accepted``, ``compressed`` or ``retained``.
        """
        state, retained = ClusterState(), vectors.limit(0)
        scratch = OutputStore(vectors.sparkSession)
        members_table = scratch.table("members")
        lineage = lineage_table(scratch)
        is_retained = F.col("cluster_id") == UNASSIGNED
        retained_features = F.when(is_retained, F.col("features"))
        for batch_no, batch in StagedBatches(vectors):
            with cached(batch.unionByName(retained)) as candidates:
                state, rule = self._absorb(state.compacted(lineage), candidates)
                assigned = members_table.write(
                    assign_clusters(candidates, rule).withColumn(
                        "features", retained_features
                    )
                )
            retained = assigned.filter(is_retained).select(*vectors.columns)
            logger.info(
                "group sizes after batch %d: %s", batch_no, state.summaries.n.tolist()
            )
        if not members_table.exists():
            raise TooFewVectorsError(1, 0)

        state = state.merged(
            merging.merge_to_k(state.summaries, self.k, merging.ward_linkage)
        ).finished()
        route = F.when(F.col("cluster_id") < self.k, "accepted").otherwise("compressed")
        recorded = (
            members_table.read_all().filter(~is_retained).withColumn("route", route)
        )
        resolved = state.resolve(recorded, lineage)
        nearest = state.summaries.means().nearest
        retained_members = assign_clusters(retained, nearest).withColumn(
            "route", F.lit("retained")
        )
        columns = ("track_id", "batch_no", "cluster_id", "route")
        assignments = resolved.unionByName(retained_members).select(*columns)
        return state.summaries + summarize_clusters(retained, nearest), assignments

    def _absorb(
        self, state: ClusterState, candidates: DataFrame
    ) -> tuple[ClusterState, AssignmentRule]:
        """Process one batch. Main clusters have ids below k; mini-cluster ids start at k."""
        summaries = state.summaries
        main_clusters = summaries.take(summaries.cluster_id < self.k)
        mini_clusters = summaries.take(summaries.cluster_id >= self.k)
        if not len(main_clusters):
            main_clusters = kmeans(candidates, self.k).summaries
        pooled_variances = _robust_pooled_variances(main_clusters)
        rule = self._acceptance_test(main_clusters, pooled_variances)
        if len(mini_clusters):
            rule = otherwise(
                rule, self._acceptance_test(mini_clusters, pooled_variances)
            )
        batch_summaries = summarize_clusters(candidates, rule)
        state = state.adding(batch_summaries.placed())
        if UNASSIGNED not in batch_summaries.cluster_id:
            return state, rule

        with cached(filter_unassigned(candidates, rule)) as unassigned:
            grouped = kmeans(unassigned, self.k, n_starts=1).numbered_from(
                max(self.k, state.next_id())
            )
        tight_groups = grouped.summaries.take(
            self._is_tight(grouped.summaries, pooled_variances)
        )
        remaining_capacity = self.max_mini_clusters - len(mini_clusters)
        tight_groups = tight_groups.take(
            np.sort(np.argsort(-tight_groups.n, kind="stable")[:remaining_capacity])
        )

        def assign_to_tight_groups(
            vectors: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            ids, distances = grouped.centres.nearest(vectors)
            return (
                np.where(np.isin(ids, tight_groups.cluster_id), ids, UNASSIGNED),
                distances,
            )

        return self._unite_minis(
            state.adding(tight_groups), pooled_variances
        ), otherwise(rule, assign_to_tight_groups)

    def _acceptance_test(
        self, clusters: ClusterSummaries, pooled_variances: np.ndarray
    ) -> AssignmentRule:
        deviations = clusters.squared_deviations() + PRIOR_MEMBERS * pooled_variances
        weights = (
            (clusters.n[:, None] - 1 + PRIOR_MEMBERS)
            / deviations
            / len(pooled_variances)
        )
        origin = clusters.means().points.mean(axis=0)
        means = clusters.means().points - origin
        ids = clusters.cluster_id
        threshold = self.acceptance

        def assign_within_threshold(
            vectors: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            x = vectors - origin
            squared_scores = (
                x**2 @ weights.T
                - 2 * x @ (means * weights).T
                + (means**2 * weights).sum(1)
            )
            score = np.sqrt(np.maximum(squared_scores.min(axis=1), 0))
            return (
                np.where(
                    score <= threshold, ids[squared_scores.argmin(axis=1)], UNASSIGNED
                ),
                score,
            )

        return assign_within_threshold

    def _is_tight(
        self, groups: ClusterSummaries, pooled_variances: np.ndarray
    ) -> np.ndarray:
        relative_deviations = (groups.squared_deviations() / pooled_variances).mean(
            axis=1
        )
        return (groups.n >= self.min_group) & (
            relative_deviations <= self.tightness * (groups.n - 1)
        )

    def _unite_minis(
        self, state: ClusterState, pooled_variances: np.ndarray
    ) -> ClusterState:
        """Merge the closest mini-clusters as long as they stay tight."""
        new_ids = state.summaries.cluster_id.copy()
        is_mini = new_ids >= self.k
        if not is_mini.any():
            return state
        mini_clusters = state.summaries.take(is_mini)
        for labels in merging.compute_merge_levels(
            mini_clusters, 1, merging.centroid_linkage
        ).values():
            if not self._is_tight(
                mini_clusters.relabelled(labels), pooled_variances
            ).all():
                break
            new_ids[is_mini] = labels
        return state.merged(new_ids)


def _robust_pooled_variances(clusters: ClusterSummaries) -> np.ndarray:
    """Return the within-cluster variance of each dimension.

    The pooled variances are rescaled to match the median cluster, so that neither a large set of
    duplicates nor a cluster of outliers dominates the estimate.
    """
    min_variances = VARIANCE_FLOOR * (
        1 + clusters.square_sum.sum(axis=0) / clusters.n.sum()
    )
    non_singletons = clusters.take(clusters.n > 1)
    if not len(non_singletons):
        return min_variances
    deviations = non_singletons.squared_deviations()
    dof = non_singletons.n - 1
    pooled = np.maximum(deviations.sum(axis=0) / dof.sum(), min_variances)
    return np.maximum(
        pooled * np.median((deviations / pooled).mean(axis=1) / dof), min_variances
    )
