"""Clusters represented by a fixed number of exemplar tracks instead of summary statistics."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions.geometry import (
    ClusterCentres,
    groups,
    row_distances,
    sort_order,
)
from reeltone.functions.numeric import zero_if_tiny
from reeltone.operators.cluster.assignment import DEFAULT_NUM_CLUSTERS
from reeltone.operators.cluster.model_table import ModelTable
from reeltone.operators.cluster.seeding import sample_tracks
from reeltone.operators.cluster.summaries import ClusterSummaries

EXEMPLARS_PER_CLUSTER = 10
DISTANCE_DECIMALS = 6


@dataclass(frozen=True)
class Exemplars(ModelTable):
    """The exemplar tracks of each cluster. All clusters have the same number; tracks may repeat."""

    SCHEMA = "cluster_id int, track_id bigint, batch_no int, distance double, features array<double>"

    cluster_id: np.ndarray
    track_id: np.ndarray
    batch_no: np.ndarray
    distance: np.ndarray
    features: np.ndarray

    @classmethod
    def draw(
        cls,
        vectors: DataFrame,
        k: int = DEFAULT_NUM_CLUSTERS,
        size: int = EXEMPLARS_PER_CLUSTER,
        earliest_batches: bool = False,
    ) -> Exemplars:
        """Initialize each of ``k`` clusters with an independent sample of ``size`` tracks."""
        samples_df = F.broadcast(sample_tracks(vectors, k, size, earliest_batches))
        exemplars_df = vectors.join(samples_df, "track_id").withColumn(
            "distance", F.lit(0.0)
        )
        return cls.from_frame(exemplars_df)._measured()

    def centres(self) -> ClusterCentres:
        """Return the mean of each cluster's exemplars."""
        sorted_exemplars = self.take(np.argsort(self.track_id))
        return ClusterSummaries.of(
            sorted_exemplars.cluster_id, sorted_exemplars.features
        ).means()

    def after(self, vectors: DataFrame) -> Exemplars:
        """Return the updated exemplars after assigning all ``vectors`` to their nearest centres.

        Each incoming vector evicts its cluster's farthest exemplar. Centres are fixed during the
        pass, so the result is the latest vector plus the nearest of the rest. This is a top-k
        selection, so each task can find its candidates independently, regardless of row order.
        """
        return self.admitting(self.arrivals(vectors))

    def arrivals(self, vectors: DataFrame) -> Exemplars:
        """Select the exemplar candidates from ``vectors``, each assigned to its nearest cluster."""
        centres, size = self.centres(), self._size()

        def assign_nearest(
            track_id: np.ndarray, batch_no: np.ndarray, features: np.ndarray
        ) -> Exemplars:
            cluster_id, distance = centres.nearest(features)
            return Exemplars(cluster_id, track_id, batch_no, distance, features)

        return Exemplars.aggregate(
            vectors.select("track_id", "batch_no", "features"),
            assign_nearest,
            lambda candidates: candidates._survivors(size, n_old=0),
        )

    def shortlist(self, *partial_candidates: Exemplars) -> Exemplars:
        """Merge partial :meth:`arrivals` results into the candidates for a full pass."""
        return self.concat(partial_candidates)._survivors(self._size(), n_old=0)

    def admitting(self, candidates: Exemplars) -> Exemplars:
        return (
            self.concat([self, candidates])
            ._survivors(self._size(), n_old=len(self))
            ._measured()
        )

    def after_passes(self, vectors: DataFrame, passes: int) -> Exemplars:
        """Apply :meth:`after` up to ``passes`` times, stopping once the exemplars are unchanged."""
        exemplars = self
        for _ in range(passes):
            previous = exemplars
            exemplars = exemplars.after(vectors)
            if np.array_equal(previous.track_id, exemplars.track_id):
                break
        return exemplars

    def holdings(self, spark: SparkSession) -> DataFrame:
        """Return ``batch_no``, ``copies`` and ``distance`` to the centre per cluster and track."""
        distance = zero_if_tiny(F.max("distance"), 10.0**-DISTANCE_DECIMALS)
        return (
            self.to_frame(spark)
            .groupBy("cluster_id", "track_id", "batch_no")
            .agg(F.count("*").cast("int").alias("copies"), distance.alias("distance"))
        )

    def _size(self) -> int:
        return len(self) // len(np.unique(self.cluster_id))

    def _measured(self) -> Exemplars:
        """Sort by cluster and track, and recompute distances to each cluster's exemplar mean."""
        sorted_exemplars = self.take(sort_order(self.cluster_id, self.track_id))
        assigned_centres = self.centres().of(sorted_exemplars.cluster_id)
        return replace(
            sorted_exemplars,
            distance=row_distances(sorted_exemplars.features, assigned_centres),
        )

    def _survivors(self, size: int, n_old: int) -> Exemplars:
        """Keep ``size`` rows per cluster: the latest row plus the nearest of the rest.

        The first ``n_old`` rows are existing exemplars; the remaining rows are new candidates.
        """
        rounded_distances = self.distance.round(DISTANCE_DECIMALS)
        selected_rows = []
        for rows in groups(self.cluster_id):
            track_ids = self.track_id[rows]
            latest_row = rows[
                sort_order(rows >= n_old, self.batch_no[rows], track_ids)[-1]
            ]
            selected_rows.extend(
                rows[
                    sort_order(rows != latest_row, rounded_distances[rows], track_ids)[
                        :size
                    ]
                ]
            )
        return self.take(np.array(selected_rows, dtype=int))
