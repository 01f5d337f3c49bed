"""Distributed k-means in which multiple starts and problems share each pass over the data.

MLlib's k-means does not accept initial centres and runs one start per fit, so ten starts would
scan the data ten times as often.

Initialization follows Bahmani et al., "Scalable K-Means++" (2012). Each start samples its own
candidates from the full dataset. Every vector is then aggregated into the nearest candidate across
all starts, which costs no more than aggregating per start and gives much finer-grained summaries.
Running k-means++ on those summaries gives each start initial centres that are close enough to
converge in a few full passes.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from reeltone.functions.draws import SEED
from reeltone.functions.geometry import (
    UNASSIGNED,
    ClusterCentres,
    AssignmentRule,
    iter_blocks,
    row_distances,
)
from reeltone.operators.cluster.assignment import (
    assign_clusters,
    rebase_rule_distances,
    renumber_by_min_member,
)
from reeltone.operators.cluster.seeding import sample_distinct_sets
from reeltone.operators.cluster.summaries import ClusterSummaries, summarize_clusterings

logger = logging.getLogger(__name__)

NUM_STARTS = 10
CANDIDATES_PER_CENTRE = 8
# A start has converged when updating its centres cuts the squared error by at most this fraction.
TOLERANCE = 1e-3
# A warning is logged if any start has not converged by this limit.
MAX_PASSES = 300


class Clustering(NamedTuple):
    """Cluster centres and the summaries of the vectors nearest to each."""

    centres: ClusterCentres
    summaries: ClusterSummaries

    def squared_error(self) -> float:
        """Return the sum of squared distances from the vectors to their cluster means."""
        return float(self.summaries.squared_deviations().sum())

    def gain(self) -> float:
        """Return the reduction in squared error from moving the centres to the cluster means."""
        means = self.summaries.means()
        centre_shifts = row_distances(means.points, self.centres.of(means.ids))
        return float(self.summaries.n @ centre_shifts**2)

    def has_converged(self) -> bool:
        return not self.gain() > TOLERANCE * self.squared_error() > 0

    def moved(self) -> ClusterCentres:
        return self.centres.moved_to(self.summaries.means())

    def rule(self) -> AssignmentRule:
        """Return a rule that assigns by nearest centre and reports distance to the cluster mean."""
        return rebase_rule_distances(self.centres.nearest, self.summaries.means())

    def numbered_from(self, first_id: int) -> Clustering:
        return Clustering(
            replace(self.centres, ids=self.centres.ids + first_id),
            replace(self.summaries, cluster_id=self.summaries.cluster_id + first_id),
        )


class KMeansProblem(NamedTuple):
    """A request for ``k`` clusters of the vectors ``taken`` leaves unassigned (default: all)."""

    k: int
    taken: AssignmentRule | None = None

    def covers(self, vectors: np.ndarray) -> np.ndarray:
        return (
            self.taken(vectors)[0] == UNASSIGNED
            if self.taken
            else np.ones(len(vectors), bool)
        )


class _Initialization(NamedTuple):
    problem: int
    centres: ClusterCentres


def refine_centres(
    vectors: DataFrame, centres: ClusterCentres, passes: int
) -> ClusterCentres:
    """Run up to ``passes`` Lloyd iterations. Centres with no assigned vectors are unchanged."""
    return refine_centre_sets(vectors, [centres], passes)[0]


def refine_centre_sets(
    vectors: DataFrame, centre_sets: Sequence[ClusterCentres], passes: int
) -> list[ClusterCentres]:
    """Apply :func:`refine_centres` to several sets of centres at once."""
    for _ in range(passes):
        clusterings = _assign_for_all_starts(
            vectors,
            [KMeansProblem(0)],
            [_Initialization(0, centres) for centres in centre_sets],
        )
        centre_sets = [clustering.moved() for clustering in clusterings]
        if not any(
            len(clustering.summaries) and clustering.gain()
            for clustering in clusterings
        ):
            break
    return list(centre_sets)


def kmeans(
    vectors: DataFrame, k: int, n_starts: int = NUM_STARTS, seed: int = SEED
) -> Clustering | None:
    """Return the best of ``n_starts`` runs by squared error, or None if there are no vectors.

    If there are fewer than ``k`` distinct vectors, each becomes its own cluster.
    """
    return select_best_clustering(
        run_all_starts(vectors, [KMeansProblem(k)], n_starts, seed)[0]
    )


def select_best_clustering(clusterings: Sequence[Clustering]) -> Clustering | None:
    return min(clusterings, key=Clustering.squared_error, default=None)


def run_all_starts(
    vectors: DataFrame,
    problems: Sequence[KMeansProblem],
    n_starts: int = NUM_STARTS,
    seed: int = SEED,
) -> list[list[Clustering]]:
    """Return each start's final clustering, by problem. A problem with no vectors has none."""
    active_starts = _initialize_starts(vectors, problems, n_starts, seed)
    results = [[] for _ in problems]
    for passes_left in reversed(range(MAX_PASSES)):
        if not active_starts:
            break
        starts, active_starts = active_starts, []
        for start, clustering in zip(
            starts, _assign_for_all_starts(vectors, problems, starts), strict=True
        ):
            if clustering.has_converged() or not passes_left:
                results[start.problem].append(clustering)
            if not clustering.has_converged():
                active_starts.append(_Initialization(start.problem, clustering.moved()))
    if active_starts:
        logger.warning(
            "%d starts have not converged after %d passes",
            len(active_starts),
            MAX_PASSES,
        )
    return results


def run_kmeans(
    vectors: DataFrame, id_column: str, k: int, n_starts: int = NUM_STARTS
) -> tuple[ClusterSummaries, DataFrame]:
    """Run k-means, and number the clusters from 0 in order of their lowest ``id_column``.

    Returns the cluster summaries and the input rows, with ``features`` replaced by ``cluster_id``
    and ``distance`` to the cluster mean.
    """
    clustering = kmeans(vectors, k, n_starts) or Clustering(
        ClusterCentres.numbered([]), ClusterSummaries.empty()
    )
    assigned_df = assign_clusters(vectors, clustering.rule()).drop("features")
    members_df, id_mapping = renumber_by_min_member(assigned_df, id_column)
    return (
        clustering.summaries.relabelled(
            [id_mapping[old_id] for old_id in clustering.summaries.cluster_id]
        ),
        members_df,
    )


def _initialize_starts(
    vectors: DataFrame, problems: Sequence[KMeansProblem], n_starts: int, seed: int
) -> list[_Initialization]:
    """Choose initial centres for every start in three passes over the data.

    Sample k vectors uniformly, oversample with weights equal to the squared distance from those,
    and then summarize the vectors nearest to each candidate.
    """
    problem_ids = np.repeat(range(len(problems)), n_starts)

    def uniform_weights(features: np.ndarray) -> np.ndarray:
        return np.array([problem.covers(features) for problem in problems])[problem_ids]

    initial_samples = sample_distinct_sets(
        vectors, [problems[p].k for p in problem_ids], uniform_weights, seed
    )
    starts = [
        _Initialization(p, ClusterCentres.numbered(c))
        for p, c in zip(problem_ids, initial_samples, strict=True)
        if len(c)
    ]
    if not starts:
        return []
    assign = _make_assigner(problems, starts)
    k_values = [problems[start.problem].k for start in starts]
    sample_sizes = [CANDIDATES_PER_CENTRE * k for k in k_values]
    weighted_samples = sample_distinct_sets(
        vectors, sample_sizes, lambda features: assign(features)[1] ** 2, seed + 1
    )
    candidate_pools = defaultdict(list)
    for start, sample in zip(starts, weighted_samples, strict=True):
        candidate_pools[start.problem] += [*start.centres.points, *sample]
    candidates = [
        _Initialization(p, ClusterCentres.numbered(_deduplicate_points(pool)))
        for p, pool in candidate_pools.items()
    ]
    candidate_clusters = dict(
        zip(
            candidate_pools,
            _assign_for_all_starts(vectors, problems, candidates),
            strict=True,
        )
    )
    rng = np.random.default_rng(seed)
    return [
        _Initialization(
            problem_id,
            _fit_weighted_kmeans(candidate_clusters[problem_id].summaries, k, rng),
        )
        for (problem_id, _), k in zip(starts, k_values, strict=True)
    ]


def _deduplicate_points(points: list[np.ndarray]) -> list[np.ndarray]:
    return list({point.tobytes(): point for point in points}.values())


def _make_assigner(
    problems: Sequence[KMeansProblem], starts: Sequence[_Initialization]
) -> Callable:
    """Build a function that assigns vectors to their nearest centre for every start.

    Vectors outside a start's problem are left unassigned, with distance 0. Only one small block of
    vectors is copied at a time, regardless of the number of problems.
    """

    def assign(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids = np.full((len(starts), len(features)), UNASSIGNED, np.int32)
        distances = np.zeros(ids.shape)
        for problem_id in {start.problem for start in starts}:
            for rows in iter_blocks(
                np.flatnonzero(problems[problem_id].covers(features))
            ):
                block = features[rows]
                for start_idx, (start_problem_id, centres) in enumerate(starts):
                    if start_problem_id == problem_id:
                        ids[start_idx, rows], distances[start_idx, rows] = (
                            centres.nearest(block)
                        )
        return ids, distances

    return assign


def _assign_for_all_starts(
    vectors: DataFrame,
    problems: Sequence[KMeansProblem],
    starts: Sequence[_Initialization],
) -> list[Clustering]:
    assign = _make_assigner(problems, starts)
    centre_counts = [len(start.centres) for start in starts]
    summaries = summarize_clusterings(
        vectors, centre_counts, lambda features: assign(features)[0]
    )
    return [
        Clustering(start.centres, s.placed())
        for start, s in zip(starts, summaries, strict=True)
    ]


def _fit_weighted_kmeans(
    summaries: ClusterSummaries, k: int, rng: np.random.Generator
) -> ClusterCentres:
    """Run k-means++ and Lloyd's algorithm on the means of ``summaries``, weighted by count."""
    means = summaries.means().points
    seeds = []
    min_sq_distances = np.full(len(summaries), np.inf)
    while len(seeds) < k and min_sq_distances.any():
        weights = summaries.n * (min_sq_distances if seeds else 1)
        seeds.append(means[np.argmax(weights / rng.exponential(size=len(summaries)))])
        min_sq_distances = np.minimum(
            min_sq_distances, row_distances(means, seeds[-1]) ** 2
        )

    centres = ClusterCentres.numbered(seeds)
    labels = None
    for _ in range(MAX_PASSES):
        previous_labels, (labels, _) = labels, centres.nearest(means)
        if np.array_equal(previous_labels, labels):
            break
        centres = centres.moved_to(summaries.relabelled(labels).means())
    return centres
