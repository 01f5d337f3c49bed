"""Per-cluster statistics that can be merged without rescanning the vectors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.geometry import (
    UNASSIGNED,
    ClusterCentres,
    AssignmentRule,
    groups,
)
from reeltone.operators.cluster.model_table import ModelTable


@dataclass(frozen=True)
class ClusterSummaries(ModelTable):
    """Additive count, sums and sums of squares for each non-empty cluster, sorted by id."""

    SCHEMA = (
        "cluster_id int, n bigint, value_sum array<double>, square_sum array<double>"
    )

    cluster_id: np.ndarray
    n: np.ndarray
    value_sum: np.ndarray
    square_sum: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> ClusterSummaries:
        """Summarize one batch of vectors by their assigned cluster ``ids``."""
        return cls(
            ids, np.ones(len(ids), np.int64), vectors, vectors * vectors
        ).combined()

    @classmethod
    def of_each(
        cls, assignments: Sequence[np.ndarray], vectors: np.ndarray
    ) -> ClusterSummaries:
        """Summarize one batch under several clusterings, interleaving their cluster ids."""
        ones = np.ones(len(vectors), np.int64)
        squares = vectors * vectors
        return cls.concat(
            cls(ids * len(assignments) + index, ones, vectors, squares).combined()
            for index, ids in enumerate(assignments)
        )

    def each(self, n_clusterings: int) -> list[ClusterSummaries]:
        """Split interleaved summaries into one table per clustering."""
        cluster_id, clustering_index = np.divmod(self.cluster_id, n_clusterings)
        return [
            replace(self, cluster_id=cluster_id).take(clustering_index == i)
            for i in range(n_clusterings)
        ]

    def __add__(self, other: ClusterSummaries) -> ClusterSummaries:
        return self.concat([self, other]).combined()

    def combined(self) -> ClusterSummaries:
        """Sum the rows that share a cluster id, returning one row per id."""
        if (np.diff(self.cluster_id) > 0).all():
            return self
        id_groups = groups(self.cluster_id)
        result = self.take(np.array([group[0] for group in id_groups]))
        for row, group in enumerate(id_groups):
            if len(group) > 1:
                for sums, column in zip(
                    result._columns()[1:], self._columns()[1:], strict=True
                ):
                    sums[row] = column[group].sum(axis=0)
        return result

    def relabelled(self, new_ids: np.ndarray) -> ClusterSummaries:
        """Assign a new id to each row, merging rows that receive the same id."""
        return replace(self, cluster_id=np.asarray(new_ids)).combined()

    def placed(self) -> ClusterSummaries:
        """Drop the summary row for unassigned vectors."""
        return self.take(self.cluster_id != UNASSIGNED)

    def means(self) -> ClusterCentres:
        return ClusterCentres(self.cluster_id, self.value_sum / self.n[:, None])

    def squared_deviations(self) -> np.ndarray:
        """Return the sum of squared deviations from the mean, per cluster and dimension."""
        return np.maximum(self.square_sum - self.value_sum**2 / self.n[:, None], 0)


@dataclass(frozen=True)
class ClusterMoments(ModelTable):
    """Count, mean and sum of squared deviations for each non-empty cluster, sorted by id.

    Unlike raw sums of squares, these are numerically stable when values are large relative to their
    spread. Where all values are equal, the mean is exactly that value and the deviation exactly 0.
    """

    SCHEMA = (
        "cluster_id int, n bigint, mean array<double>, squared_deviation array<double>"
    )

    cluster_id: np.ndarray
    n: np.ndarray
    mean: np.ndarray
    squared_deviation: np.ndarray

    def combined(self) -> ClusterMoments:
        """Pool the rows that share a cluster id, returning one row per id."""
        rows = []
        for group in groups(self.cluster_id):
            n, base_mean = self.n[group], self.mean[group[0]]
            offsets = self.mean[group] - base_mean
            shift = n @ offsets / n.sum()
            squared_deviation = (
                self.squared_deviation[group].sum(axis=0) + n @ (offsets - shift) ** 2
            )
            rows.append(
                (
                    self.cluster_id[group[0]],
                    n.sum(),
                    base_mean + shift,
                    squared_deviation,
                )
            )
        return ClusterMoments(*map(np.array, zip(*rows, strict=True))) if rows else self

    def relabelled(self, new_ids: np.ndarray) -> ClusterMoments:
        """Assign a new id to each row, pooling rows that receive the same id."""
        return replace(self, cluster_id=np.asarray(new_ids)).combined()

    def overall(self) -> ClusterMoments:
        """Pool all clusters into a single row."""
        return self.relabelled(np.zeros_like(self.cluster_id))

    def means(self) -> ClusterCentres:
        return ClusterCentres(self.cluster_id, self.mean)

    def varies(self) -> np.ndarray:
        """Return whether the variance is non-zero, per cluster and dimension."""
        return self.squared_deviation > 0

    def deviations(self) -> np.ndarray:
        """Return the population standard deviation, per cluster and dimension."""
        return np.sqrt(self.squared_deviation / self.n[:, None])

    def scales(self) -> np.ndarray:
        """Return standardization divisors, infinite for constant dimensions so they scale to 0."""
        return np.where(self.varies(), self.deviations(), np.inf)


@dataclass(frozen=True)
class _CrossProducts(ModelTable):
    """A square matrix of summed cross products, stored as one table row per matrix row."""

    SCHEMA = "dim int, sums array<double>"

    dim: np.ndarray
    sums: np.ndarray

    def combined(self) -> _CrossProducts:
        sums = [self.sums[rows].sum(axis=0) for rows in groups(self.dim)]
        return _CrossProducts(np.unique(self.dim), np.array(sums))


def summarize_clusters(vectors: DataFrame, rule: AssignmentRule) -> ClusterSummaries:
    """Assign vectors to clusters using ``rule`` and summarize each cluster in a single pass."""

    def map_batch(features: np.ndarray) -> ClusterSummaries:
        return ClusterSummaries.of(rule(features)[0], features)

    return ClusterSummaries.aggregate(
        vectors.select("features"), map_batch, ClusterSummaries.combined
    )


def summarize_clusterings(
    vectors: DataFrame,
    sizes: Sequence[int],
    assign: Callable[[np.ndarray], Sequence[np.ndarray]],
) -> list[ClusterSummaries]:
    """Like :func:`summarize_clusters`, but for several clusterings at once.

    ``sizes`` gives the number of clusters in each, and ``assign`` returns the cluster ids for each.
    """

    def map_batch(features: np.ndarray) -> ClusterSummaries:
        return ClusterSummaries.of_each(assign(features), features)

    features = vectors.select("features")
    return ClusterSummaries.aggregate(
        features, map_batch, ClusterSummaries.combined, sum(sizes)
    ).each(len(sizes))


def compute_cluster_moments(members: DataFrame) -> ClusterMoments:
    """Compute each cluster's count, mean and sum of squared deviations in a single pass."""

    def map_batch(ids: np.ndarray, features: np.ndarray) -> ClusterMoments:
        return ClusterMoments(
            ids, np.ones(len(ids), dtype=np.int64), features, np.zeros((len(ids), 1))
        )

    return ClusterMoments.aggregate(
        members.select("cluster_id", "features"), map_batch, ClusterMoments.combined
    )


def compute_overall_moments(vectors: DataFrame) -> ClusterMoments:
    """Compute the moments of all vectors as a single row."""
    return compute_cluster_moments(vectors.withColumn("cluster_id", F.lit(0)))


def compute_correlations(vectors: DataFrame, moments: ClusterMoments) -> np.ndarray:
    """Compute the correlation matrix given the overall ``moments``; constant features get 0."""
    mean, scale = moments.mean, moments.scales()

    def map_batch(features: np.ndarray) -> _CrossProducts:
        z_scores = (features - mean) / scale
        return _CrossProducts(np.arange(z_scores.shape[1]), z_scores.T @ z_scores)

    products = _CrossProducts.aggregate(
        vectors.select("features"), map_batch, _CrossProducts.combined
    )
    return products.sums / moments.n


def explode_by_dimension(summaries: DataFrame) -> DataFrame:
    """Explode stored summaries into one row per cluster and dimension ``dim``."""
    exploded = F.posexplode(F.arrays_zip("value_sum", "square_sum")).alias(
        "dim", "cell"
    )
    return summaries.select("cluster_id", exploded, "n").select(
        "cluster_id", "dim", "n", "cell.*"
    )
