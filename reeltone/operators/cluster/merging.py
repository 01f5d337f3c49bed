"""Agglomerative merging of clusters using only their summary statistics."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from reeltone.functions.geometry import row_distances
from reeltone.operators.cluster.summaries import ClusterSummaries

# A linkage computes the cost of merging clusters from their sizes and centroid distance.
Linkage = Callable[[float, np.ndarray, np.ndarray], np.ndarray]


def centroid_linkage(n: float, other_n: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Return the distance between centroids, ignoring cluster sizes."""
    return distance


def ward_linkage(n: float, other_n: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Return the increase in the sum of squared errors caused by the merge."""
    return n * other_n / (n + other_n) * distance**2


def compute_merge_levels(
    summaries: ClusterSummaries, k: int, linkage: Linkage
) -> dict[int, np.ndarray]:
    """Repeatedly merge the lowest-cost pair until ``k`` clusters remain.

    Returns a mapping from each cluster count reached to the cluster id of every row of
    ``summaries`` at that level. A merged cluster keeps the lower id, and cost ties are broken
    in favour of the pair with the lowest ids.
    """
    n_clusters = len(summaries)
    n = summaries.n.astype(float)
    sums = summaries.value_sum.copy()
    means = summaries.means().points
    labels = np.arange(n_clusters)
    costs = np.full((n_clusters, n_clusters), np.inf)

    def update_costs(row: int, others: np.ndarray) -> None:
        cost = linkage(n[row], n[others], row_distances(means[others], means[row]))
        costs[row, others] = costs[others, row] = np.minimum(cost, np.finfo(float).max)

    for row in range(n_clusters):
        update_costs(row, np.arange(row))
    levels = {n_clusters: summaries.cluster_id}
    for remaining in range(n_clusters - 1, k - 1, -1):
        target, source = divmod(int(costs.argmin()), n_clusters)
        n[target] += n[source]
        sums[target] += sums[source]
        means[target] = sums[target] / n[target]
        labels[labels == source] = target
        costs[source, :] = costs[:, source] = np.inf
        update_costs(target, np.setdiff1d(labels, target))
        levels[remaining] = summaries.cluster_id[labels]
    return levels


def merge_to_k(
    summaries: ClusterSummaries, k: int, linkage: Linkage = centroid_linkage
) -> np.ndarray:
    """Merge down to at most ``k`` clusters and return the new id for each row of ``summaries``."""
    return compute_merge_levels(summaries, k, linkage)[min(k, len(summaries))]


def to_consecutive_ids(ids: np.ndarray) -> np.ndarray:
    """Renumber ``ids`` consecutively from 0, preserving their grouping and order."""
    return np.unique(ids, return_inverse=True)[1]
