"""Incremental updates to persisted clusters, without rereading previously ingested vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.geometry import ClusterCentres
from reeltone.operators.cluster.assignment import (
    OUTLIER_DISTANCE,
    assign_clusters,
    flag_outliers,
)
from reeltone.operators.cluster.summaries import ClusterSummaries, summarize_clusters
from reeltone.sources.scratch import materialize
from reeltone.sources.store import OutputStore

MEMBERS_SCHEMA = "track_id bigint, cluster_id int, distance double"


class ClusterStore:
    """Versioned cluster summaries, with append-only logs of members and outliers.

    The summaries are written last and act as the commit marker. Only committed versions are read
    from the other tables, so an interrupted update has no visible effect.
    """

    def __init__(self, store: OutputStore):
        self.spark = store.spark
        self._summaries = store.table("cluster_summaries", ClusterSummaries.SCHEMA)
        self._members = store.table("cluster_members", MEMBERS_SCHEMA)
        self._outliers = store.table(
            "cluster_outliers", f"{MEMBERS_SCHEMA}, features array<double>"
        )

    def exists(self) -> bool:
        return self._summaries.exists()

    def members(self) -> DataFrame:
        return self._members.read_all(self._summaries.versions())

    def outliers(self) -> DataFrame:
        """Return the vectors that were too far from every mean, each with its nearest cluster."""
        return self._outliers.read_all(self._summaries.versions()[1:])

    def create(self, vectors: DataFrame, centres: ClusterCentres) -> None:
        """Initialize the store, assigning each vector to its nearest centre at any distance."""
        version = self._members.next_version()
        self._members.write(assign_clusters(vectors, centres.nearest), version)
        self._summaries.write(
            summarize_clusters(vectors, centres.nearest).to_frame(self.spark), version
        )

    def absorb(self, vectors: DataFrame, threshold: float = OUTLIER_DISTANCE) -> None:
        """Add each new track to the cluster with the nearest mean, or record it as an outlier."""
        summaries = ClusterSummaries.from_frame(self._summaries.read()).combined()
        means = summaries.means()
        existing_ids = (
            self.members().select("track_id").union(self.outliers().select("track_id"))
        )
        new_vectors = vectors.join(existing_ids, "track_id", "left_anti")
        flagged_df = materialize(
            flag_outliers(assign_clusters(new_vectors, means.nearest), threshold)
        )
        if flagged_df.isEmpty():
            return
        inliers = flagged_df.filter(~F.col("is_outlier"))
        version = self._members.next_version()
        self._members.write(inliers, version)
        self._outliers.write(flagged_df.filter("is_outlier"), version)
        updated_summaries = summaries + summarize_clusters(inliers, means.nearest)
        self._summaries.write(updated_summaries.to_frame(self.spark), version)

    def growth(self) -> DataFrame:
        """Return ``n_before``, ``n_added``, ``n_outliers`` and ``centroid`` for each cluster.

        ``n_before`` is the cluster's initial size, before any incremental update.
        """
        initial_summaries = self._summaries.read(self._summaries.versions()[0])
        outlier_counts = (
            self.outliers().groupBy("cluster_id").agg(F.count("*").alias("n_outliers"))
        )
        return (
            self._summaries.read()
            .join(
                initial_summaries.select("cluster_id", F.col("n").alias("n_before")),
                "cluster_id",
            )
            .join(outlier_counts, "cluster_id", "left")
            .select(
                "cluster_id",
                "n_before",
                (F.col("n") - F.col("n_before")).alias("n_added"),
                F.coalesce("n_outliers", F.lit(0)).alias("n_outliers"),
                F.transform("value_sum", lambda value: value / F.col("n")).alias(
                    "centroid"
                ),
            )
        )
