"""Single-pass clustering: each batch is aggregated into additive summaries and then discarded."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions.geometry import UNASSIGNED, ClusterCentres, AssignmentRule
from reeltone.operators.cluster.assignment import (
    DEFAULT_NUM_CLUSTERS,
    OUTLIER_DISTANCE,
    assign_clusters,
    with_distance_to_own_centre,
)
from reeltone.operators.cluster.batches import StagedBatches
from reeltone.operators.cluster.kmeans import (
    Clustering,
    KMeansProblem,
    run_all_starts,
    select_best_clustering,
)
from reeltone.operators.cluster.last_round import FinalPassResult
from reeltone.operators.cluster.lineage import Lineage, lineage_table
from reeltone.operators.cluster.merging import merge_to_k, to_consecutive_ids
from reeltone.operators.cluster.summaries import ClusterSummaries, summarize_clusterings
from reeltone.sources.scratch import cached, create_small_dataframe
from reeltone.sources.store import OutputStore, VersionedTable

logger = logging.getLogger(__name__)

ITERATIONS = 3
ID_COLUMNS = ("track_id", "batch_no")


@dataclass(frozen=True)
class ClusterState:
    """State carried between batches. Its size is independent of the number of batches."""

    summaries: ClusterSummaries = field(default_factory=ClusterSummaries.empty)
    lineage: Lineage = field(default_factory=Lineage)

    def next_id(self) -> int:
        return self.lineage.next_id()

    def adding(self, new_summaries: ClusterSummaries) -> ClusterState:
        """Return the state with ``new_summaries`` added, for either existing or new clusters."""
        lineage = self.lineage.adding(new_summaries.cluster_id.tolist())
        return ClusterState(self.summaries + new_summaries, lineage)

    def merged(self, new_ids: np.ndarray) -> ClusterState:
        """Return the state with the i-th cluster merged into cluster ``new_ids[i]``."""
        id_mapping = dict(
            zip(self.summaries.cluster_id.tolist(), new_ids.tolist(), strict=True)
        )
        return ClusterState(
            self.summaries.relabelled(new_ids), self.lineage.merged(id_mapping)
        )

    def compacted(self, table: VersionedTable) -> ClusterState:
        """Return the state with older lineage moved to ``table``, if compaction is due."""
        return ClusterState(self.summaries, self.lineage.compacted(table))

    def finished(self) -> ClusterState:
        """Return the state with clusters renumbered from 0, for output, not further updates."""
        return self.merged(to_consecutive_ids(self.summaries.cluster_id))

    def resolve(
        self, members_df: DataFrame, table: VersionedTable | None = None
    ) -> DataFrame:
        """Map membership rows from any batch to the current cluster ids."""
        return self.lineage.resolve(members_df, table)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the summaries, each with the recent ``given_ids`` its members were written with.

        ``lineage_version`` identifies the stored table version that holds the older ids.
        """
        cluster_ids = self.summaries.cluster_id
        recent = self.lineage.recent
        given_ids = [
            [old for old, new in recent.items() if new == cluster_id]
            for cluster_id in cluster_ids
        ]
        columns = (
            cluster_ids,
            self.summaries.n,
            self.summaries.value_sum,
            self.summaries.square_sum,
        )
        schema = f"{ClusterSummaries.SCHEMA}, given_ids array<int>, lineage_version int"
        return create_small_dataframe(
            spark,
            schema,
            *columns,
            given_ids,
            [self.lineage.version] * len(cluster_ids),
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> ClusterState:
        clusters = [
            row.asDict() for row in df.drop("value_sum", "square_sum").collect()
        ]
        recent = {
            given_id: row["cluster_id"]
            for row in clusters
            for given_id in row["given_ids"]
        }
        version = clusters[0].get("lineage_version") if clusters else None
        return cls(ClusterSummaries.from_frame(df).combined(), Lineage(recent, version))


@dataclass(frozen=True)
class IncrementalClusterer:
    """Maintains at most ``k`` clusters over a sequence of vector batches.

    Each batch is assigned ``iterations`` times. Between iterations, each centre is updated to the
    mean of its existing members and the batch's inliers. Inliers from the final iteration become
    members. Outliers are grouped into new clusters by k-means, and the closest clusters are then
    merged until ``k`` remain. Every vector is counted exactly once.
    """

    k: int = DEFAULT_NUM_CLUSTERS
    threshold: float = OUTLIER_DISTANCE
    iterations: int = ITERATIONS

    def fit(
        self, vectors: DataFrame, measure: bool = False
    ) -> tuple[ClusterSummaries, DataFrame]:
        """Return the final summaries and each vector's ``track_id``, ``batch_no``, ``cluster_id``.

        Each batch is read from its own directory, and its members are appended to a single table.
        If ``measure`` is set, that table also stores the vectors, so their ``distance`` to the
        final mean can be added without a join.
        """
        batches = StagedBatches(vectors)
        state = ClusterState()
        seeds = batches.seeds(self.k).centres()
        scratch_store = OutputStore(vectors.sparkSession)
        members_table = scratch_store.table("members")
        lineage = lineage_table(scratch_store)
        passthrough_cols = (*ID_COLUMNS, "features") if measure else ID_COLUMNS
        for batch_no, staged_df in batches:
            with cached(staged_df) as batch_df:
                state, _ = self.absorb(
                    state.compacted(lineage),
                    batch_df,
                    seeds,
                    members_table.write,
                    passthrough_cols,
                )
            logger.info(
                "cluster sizes after batch %d: %s", batch_no, state.summaries.n.tolist()
            )

        state = state.finished()
        members_df = state.resolve(members_table.read_all(), lineage)
        if measure:
            members_df = with_distance_to_own_centre(
                members_df, state.summaries.means()
            ).drop("features")
        return state.summaries, members_df

    def absorb(
        self,
        state: ClusterState,
        batch_df: DataFrame,
        seeds: ClusterCentres | None,
        write_members: Callable[[DataFrame], object] | None = None,
        passthrough_cols: Sequence[str] = ID_COLUMNS,
    ) -> tuple[ClusterState, AssignmentRule]:
        """Process one batch and return the updated state and the batch's assignment rule.

        ``seeds`` are the initial centres if the state has no clusters; they have zero weight.
        ``write_members`` receives the members' ``passthrough_cols`` and assigned ``cluster_id``.
        """
        runs = [Run(self, state, seeds)]
        rules = _fit_assignment_rules(batch_df, runs)
        with FinalPassResult.over(
            batch_df, rules, passthrough_cols if write_members else ()
        ) as final_pass:
            (step,) = _finalize_batch(final_pass, runs, rules)
            if write_members:
                write_members(final_pass.members(step.rule))
        return step.state, step.rule


class Run(NamedTuple):
    """A clusterer with its current state and initial centres."""

    clusterer: IncrementalClusterer
    state: ClusterState
    seeds: ClusterCentres | None

    def centres(self) -> ClusterCentres:
        return self.state.summaries.means() if len(self.state.summaries) else self.seeds


class BatchResult(NamedTuple):
    """The result of processing one batch for one run."""

    state: ClusterState
    rule: AssignmentRule
    n_outliers: int


def update_runs(batch_df: DataFrame, runs: Sequence[Run]) -> list[BatchResult]:
    """Update several runs with one batch. They share each pass, so ``iterations`` must match."""
    rules = _fit_assignment_rules(batch_df, runs)
    with FinalPassResult.over(batch_df, rules) as final_pass:
        return _finalize_batch(final_pass, runs, rules)


def _fit_assignment_rules(
    batch_df: DataFrame, runs: Sequence[Run]
) -> list[AssignmentRule]:
    """Run all but the last iteration, updating only the centres, and return each run's rule."""
    (iterations,) = {run.clusterer.iterations for run in runs}
    centres = [run.centres() for run in runs]
    thresholds = [run.clusterer.threshold for run in runs]
    for _ in range(iterations - 1):
        rules = list(map(ClusterCentres.within, centres, thresholds))
        batch_summaries = summarize_clusterings(
            batch_df, list(map(len, centres)), partial(_assign_cluster_ids, rules)
        )
        means = (
            step.state.summaries.means()
            for step in map(_add_inliers, runs, rules, batch_summaries)
        )
        centres = list(map(ClusterCentres.moved_to, centres, means))
    return list(map(ClusterCentres.within, centres, thresholds))


def _assign_cluster_ids(
    rules: Sequence[AssignmentRule], vectors: np.ndarray
) -> list[np.ndarray]:
    return [rule(vectors)[0] for rule in rules]


def _finalize_batch(
    final_pass: FinalPassResult, runs: Sequence[Run], rules: Sequence[AssignmentRule]
) -> list[BatchResult]:
    """Add the inliers, cluster the outliers, and merge down to k clusters."""
    k_values = [run.clusterer.k for run in runs]
    steps = list(map(_add_inliers, runs, rules, final_pass.sums(sum(k_values))))
    if n_outliers := sum(step.n_outliers for step in steps):
        with cached(final_pass.outliers(n_outliers)) as outliers_df:
            outcomes = run_all_starts(
                outliers_df, list(map(KMeansProblem, k_values, rules))
            )
        steps = list(map(_add_new_clusters, steps, outcomes))
    return [
        step._replace(state=step.state.merged(merge_to_k(step.state.summaries, k)))
        for k, step in zip(k_values, steps, strict=True)
    ]


def _add_inliers(run: Run, rule: AssignmentRule, sums: ClusterSummaries) -> BatchResult:
    n_outliers = int(sums.n[sums.cluster_id == UNASSIGNED].sum())
    return BatchResult(run.state.adding(sums.placed()), rule, n_outliers)


def _add_new_clusters(step: BatchResult, outcomes: list[Clustering]) -> BatchResult:
    if not outcomes:
        return step
    new_clusters = select_best_clustering(outcomes).numbered_from(step.state.next_id())
    rule = otherwise(step.rule, new_clusters.centres.nearest)
    return BatchResult(step.state.adding(new_clusters.summaries), rule, step.n_outliers)


def filter_unassigned(vectors: DataFrame, rule: AssignmentRule) -> DataFrame:
    """Return the vectors that ``rule`` leaves unassigned."""
    return (
        assign_clusters(vectors, rule)
        .filter(F.col("cluster_id") == UNASSIGNED)
        .select(*vectors.columns)
    )


def otherwise(primary: AssignmentRule, fallback: AssignmentRule) -> AssignmentRule:
    """Return a rule that applies ``fallback`` to the vectors ``primary`` leaves unassigned."""

    def assign_with_fallback(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, distances = primary(vectors)
        is_unassigned = ids == UNASSIGNED
        if is_unassigned.any():
            ids[is_unassigned], distances[is_unassigned] = fallback(
                vectors[is_unassigned]
            )
        return ids, distances

    return assign_with_fallback
