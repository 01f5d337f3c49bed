"""Descriptive tables for reporting on and visualizing clusters."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltone.functions.geometry import ClusterCentres
from reeltone.functions.numeric import rounded_sort_key, total, zero_if_tiny
from reeltone.functions.vectors import apply_numpy_udf
from reeltone.operators.cluster.summaries import (
    compute_cluster_moments,
    compute_correlations,
    compute_overall_moments,
)
from reeltone.operators.ordering import top_n_per_group
from reeltone.sources.scratch import materialize, create_small_dataframe


def growth_by_batch(flagged_df: DataFrame, cluster_ids: Sequence[int]) -> DataFrame:
    """Count new members, outliers among them, and cumulative size per given cluster and batch."""
    counts = flagged_df.groupBy(F.col("cluster_id").alias("counted"), "batch_no").agg(
        F.count("*").alias("n"), F.count_if("is_outlier").alias("n_far")
    )
    is_same_cluster = F.col("counted") == F.col("cluster_id")
    cumulative_window = Window.partitionBy("cluster_id").orderBy("batch_no")
    return (
        counts.withColumn(
            "cluster_id", F.explode(F.lit(list(cluster_ids)).cast("array<int>"))
        )
        .groupBy("cluster_id", "batch_no")
        .agg(
            total(F.when(is_same_cluster, F.col("n"))).alias("n_new"),
            total(F.when(is_same_cluster, F.col("n_far"))).alias("n_outliers"),
        )
        .withColumn("n_total", F.sum("n_new").over(cumulative_window))
    )


def build_scatter_plot_table(
    members: DataFrame,
    centres: ClusterCentres | None = None,
    axes: tuple[int, int] = (0, 1),
) -> DataFrame:
    """Return ``x`` and ``y`` for each member (``kind`` point) and centre (``kind`` centroid).

    If ``centres`` is omitted, the per-cluster means of the members are used.
    """
    x, y = (F.col("features")[axis] for axis in axes)
    points = members.select(
        F.col("track_id").alias("id"), "cluster_id", x.alias("x"), y.alias("y")
    )
    if centres is None:
        points = materialize(points)
        centroid_coords = points.groupBy("cluster_id").agg(
            *(zero_if_tiny(F.avg(axis)).alias(axis) for axis in ("x", "y"))
        )
    else:
        schema = "cluster_id int, x double, y double"
        centroid_coords = create_small_dataframe(
            members.sparkSession, schema, centres.ids, *centres.points[:, axes].T
        )
    centroids = centroid_coords.withColumns(
        {"kind": F.lit("centroid"), "id": F.col("cluster_id")}
    )
    return points.select(F.lit("point").alias("kind"), "*").unionByName(centroids)


def principal_components(vectors: DataFrame, n_components: int = 2) -> Column:
    """Return a column that standardizes ``features`` and projects it onto the principal axes.

    Each axis is oriented so its largest-magnitude loading is positive, making signs deterministic.
    """
    overall = compute_overall_moments(vectors)
    axes = np.linalg.eigh(compute_correlations(vectors, overall)).eigenvectors[:, ::-1][
        :, :n_components
    ]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(n_components)])
    mean = overall.mean
    weights = axes / overall.scales().T
    return apply_numpy_udf(
        lambda features: (features - mean) @ weights, "array<double>", "features"
    )


def distinctive_features(
    members: DataFrame, feature_names: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each cluster's ``top_n`` features by absolute z-score of the cluster mean.

    Z-scores are relative to the whole dataset.
    """
    moments = compute_cluster_moments(members)
    overall = moments.overall()
    varying_dims = np.flatnonzero(overall.varies())
    z_scores = ((moments.mean - overall.mean) / overall.scales())[:, varying_dims]
    z_scores_df = create_small_dataframe(
        members.sparkSession,
        "cluster_id int, dim int, z double",
        np.repeat(moments.cluster_id, len(varying_dims)),
        np.tile(varying_dims, len(moments)),
        z_scores.ravel(),
    )
    top_features = top_n_per_group(
        z_scores_df, ["cluster_id"], [rounded_sort_key(F.abs("z")).desc(), "dim"], top_n
    )
    name = F.concat_ws("_", "feature", "statistic", "band").alias("name")
    named_features = top_features.join(feature_names.select("dim", name), "dim", "left")
    return named_features.select("cluster_id", "rank", "dim", "name", "z")
