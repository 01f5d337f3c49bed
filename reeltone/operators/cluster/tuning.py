"""Parameter sweeps and stability analysis. All clustering runs share each pass over the data."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.geometry import ClusterCentres
from reeltone.functions.vectors import apply_numpy_udf
from reeltone.operators.cluster.batches import StagedBatches
from reeltone.operators.cluster.incremental import (
    ClusterState,
    IncrementalClusterer,
    Run,
    update_runs,
)
from reeltone.operators.cluster.kmeans import refine_centre_sets
from reeltone.operators.cluster.seeding import sample_seeds
from reeltone.operators.cluster.summaries import ClusterSummaries
from reeltone.sources.scratch import cached, materialize, create_small_dataframe

SWEEP_SCHEMA = (
    f"k int, threshold int, {ClusterSummaries.SCHEMA}, centroid array<double>, sse double, "
    "batch_outliers array<bigint>"
)


def run_parameter_sweep(
    vectors: DataFrame, ks: Sequence[int], thresholds: Sequence[int], iterations: int
) -> DataFrame:
    """Run the one-pass clusterer for each k and threshold, and return the final clusters.

    The result has :data:`SWEEP_SCHEMA`. ``batch_outliers`` holds the number of vectors beyond
    the run's threshold in each batch, in batch order.
    """
    batches = StagedBatches(vectors)
    seeds = batches.seeds(max(ks)).features
    runs = [
        Run(
            IncrementalClusterer(k, threshold, iterations),
            ClusterState(),
            ClusterCentres.numbered(seeds[:k]),
        )
        for k in sorted(set(ks))
        for threshold in sorted(set(thresholds))
    ]
    outlier_counts = []
    for _, staged_batch in batches:
        with cached(staged_batch) as batch:
            steps = update_runs(batch, runs)
        # Assignments are not recorded, so the ids of merged clusters can be dropped.
        states = (
            ClusterState(state.summaries, state.lineage.trimmed())
            for state, _, _ in steps
        )
        runs = [
            run._replace(state=state) for run, state in zip(runs, states, strict=True)
        ]
        outlier_counts.append([step.n_outliers for step in steps])

    rows = []
    for (clusterer, state, _), batch_outliers in zip(
        runs, zip(*outlier_counts, strict=True), strict=True
    ):
        summaries = state.finished().summaries
        columns = (
            summaries.cluster_id,
            summaries.n,
            summaries.value_sum,
            summaries.square_sum,
            summaries.means().points,
        )
        for cluster in zip(
            *columns, summaries.squared_deviations().sum(axis=1), strict=True
        ):
            rows.append((clusterer.k, clusterer.threshold, *cluster, batch_outliers))
    return create_small_dataframe(
        vectors.sparkSession, SWEEP_SCHEMA, *zip(*rows, strict=True)
    )


def stability(
    vectors: DataFrame, k: int, seeds: Sequence[int], passes: int
) -> DataFrame:
    """Return each track's ``cluster_id`` in the first of several k-means runs, and its stability.

    ``stability`` is the mean Jaccard similarity of that cluster with the track's cluster in each
    other run, and ``mean_stability`` is its mean over the cluster. Both are computed from
    contingency tables of cluster pairs, which avoids a self-join on tracks.
    """
    if len(seeds) < 2:
        raise ValueError("stability needs at least two runs")
    with cached(vectors) as cached_vectors:
        runs = refine_centre_sets(
            cached_vectors,
            [sample_seeds(cached_vectors, k, seed).centres() for seed in seeds],
            passes,
        )

        def assign_in_all_runs(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            reference_ids, *other_ids = (
                centres.nearest(features)[0] for centres in runs
            )
            return reference_ids, np.column_stack(other_ids)

        assignments = apply_numpy_udf(
            assign_in_all_runs,
            "struct<cluster_id: int, others: array<int>>",
            "features",
        )
        members = materialize(
            cached_vectors.select("track_id", assignments.alias("p")).select(
                "track_id", "p.*"
            )
        )

    contingency = np.zeros((len(seeds) - 1, k, k))
    cluster_pairs = members.select(
        F.posexplode("others").alias("run", "other"), "cluster_id"
    )
    for run, other_id, reference_id, count in (
        cluster_pairs.groupBy(*cluster_pairs.columns).count().collect()
    ):
        contingency[run, reference_id, other_id] = count
    union_sizes = (
        contingency.sum(axis=1, keepdims=True)
        + contingency.sum(axis=2, keepdims=True)
        - contingency
    )
    jaccard = contingency / np.maximum(union_sizes, 1)
    cluster_stability = (jaccard * contingency).sum(axis=(0, 2)) / np.maximum(
        contingency.sum(axis=(0, 2)), 1
    )

    def score_stability(
        reference_ids: np.ndarray, other_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            jaccard[np.arange(len(jaccard)), reference_ids[:, None], other_ids].mean(
                axis=1
            ),
            cluster_stability[reference_ids],
        )

    scores = apply_numpy_udf(
        score_stability,
        "stability double, mean_stability double",
        "cluster_id",
        "others",
    )
    return members.withColumn("scores", scores).select(
        "track_id", "cluster_id", "scores.*"
    )
