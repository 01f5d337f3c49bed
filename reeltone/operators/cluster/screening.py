"""Feature screening: detect features that are near-constant, redundant or unrelated to genre."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.numeric import total, zero_if_tiny
from reeltone.operators.cluster.summaries import (
    ClusterMoments,
    compute_correlations,
    compute_overall_moments,
)
from reeltone.sources.scratch import create_small_dataframe

NEAR_CONSTANT_PERCENT = 95
_POSITIONS_SCHEMA = "dim int, stddev double, twin_dim int, twin_correlation double"


def screen_features(vectors: DataFrame, labelled: DataFrame) -> DataFrame:
    """Profile each dimension ``dim`` of ``vectors``; ``labelled`` holds vectors with a ``genre``.

    * ``stddev``, and ``top_share``, the mode's relative frequency; ``is_flat`` if at least 95%;
    * ``twin_dim``, the most correlated other dimension, and ``twin_correlation``, its coefficient;
    * ``genre_share``, the fraction of the variance explained by genre.
    """
    n, mode_count = F.sum("count"), F.max("count")
    mode_stats = (
        vectors.select(F.posexplode("features").alias("dim", "value"))
        .groupBy("dim", "value")
        .count()
        .groupBy("dim")
        .agg(
            (mode_count / n).alias("top_share"),
            (100 * mode_count >= NEAR_CONSTANT_PERCENT * n).alias("is_flat"),
        )
    )
    most_correlated = F.broadcast(
        _find_most_correlated(vectors, compute_overall_moments(vectors))
    )
    explained_variance = F.broadcast(
        _variance_explained_by_genre(labelled.dropna(subset="genre"))
    )
    stddev, correlation, genre_share = (
        zero_if_tiny(F.col(name)).alias(name)
        for name in ("stddev", "twin_correlation", "genre_share")
    )
    joined = mode_stats.join(most_correlated, "dim").join(
        explained_variance, "dim", "left"
    )
    return joined.select(
        "dim", stddev, "top_share", "is_flat", "twin_dim", correlation, genre_share
    )


def _find_most_correlated(vectors: DataFrame, moments: ClusterMoments) -> DataFrame:
    if not len(moments):
        return create_small_dataframe(vectors.sparkSession, _POSITIONS_SCHEMA)
    matrix = np.clip(compute_correlations(vectors, moments), -1, 1)
    varies = moments.varies()[0]
    is_candidate = varies[:, None] & varies & ~np.eye(len(varies), dtype=bool)
    best_dims = np.where(is_candidate, np.abs(matrix).round(9), -1).argmax(axis=1)
    rows = [
        (
            dim,
            stddev,
            *(
                (best_dim, matrix[dim, best_dim])
                if is_candidate[dim, best_dim]
                else (None, None)
            ),
        )
        for dim, (best_dim, stddev) in enumerate(
            zip(best_dims, moments.deviations()[0], strict=True)
        )
    ]
    return create_small_dataframe(
        vectors.sparkSession, _POSITIONS_SCHEMA, *zip(*rows, strict=True)
    )


def _variance_explained_by_genre(labelled: DataFrame) -> DataFrame:
    """Compute eta squared per dimension: 1 - within-genre sum of squares / total sum of squares."""
    sum_of_squares = F.when(
        F.min("value") < F.max("value"), F.count("*") * F.var_pop("value")
    )
    ss_within = total(F.when(F.isnotnull("genre"), F.col("deviation")))
    ss_total = F.sum(F.when(F.isnull("genre"), F.col("deviation")))
    return (
        labelled.select("genre", F.posexplode("features").alias("dim", "value"))
        .groupingSets([["dim", "genre"], ["dim"]], "dim", "genre")
        .agg(sum_of_squares.alias("deviation"))
        .groupBy("dim")
        .agg((1 - F.try_divide(ss_within, ss_total)).alias("genre_share"))
    )
