"""Genre classification from track features using linear discriminant analysis (LDA).

The model has a closed-form solution in terms of the per-genre means and a shared covariance
matrix. Both are computed from sums, so training takes two passes over the vectors where an
iterative fit would take a hundred.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.geometry import iter_blocks
from reeltone.functions.vectors import apply_numpy_udf
from reeltone.operators.cluster.model_table import ModelTable
from reeltone.operators.cluster.summaries import (
    compute_cluster_moments,
    compute_correlations,
)
from reeltone.operators.ordering import with_row_index
from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.scratch import cached


@dataclass(frozen=True)
class GenreClassifier(ModelTable):
    """A linear classifier that scores each genre and predicts the highest-scoring one."""

    SCHEMA = "genre string, intercept double, weights array<double>"

    genre: np.ndarray
    intercept: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, labelled_df: DataFrame, shrinkage: float = 0.2) -> GenreClassifier:
        """Fit the model on vectors labelled with a ``genre``.

        The covariance is shrunk towards the diagonal matrix of overall feature variances with
        weight ``shrinkage``, which keeps it invertible when there are fewer tracks than features.
        """
        with cached(labelled_df.select("genre", "features")) as labelled_df:
            genre_index = with_row_index(
                labelled_df.select("genre").distinct(), ["genre"], "cluster_id"
            )
            genre_lookup = SkewAwareLookup.computed(genre_index, "genre")
            if genre_lookup.is_empty():
                return cls.empty()
            genre_names = [
                name
                for name, _ in sorted(genre_lookup.table.collect(), key=itemgetter(1))
            ]
            genre_moments = compute_cluster_moments(genre_lookup.attach(labelled_df))
            overall = genre_moments.overall()
            overall_mean = overall.mean[0]
            scale = overall.scales()[0]
            correlation = compute_correlations(labelled_df, overall)

        priors = genre_moments.n / overall.n
        means = (genre_moments.mean - overall_mean) / scale
        within_class_cov = correlation - (means.T * priors) @ means
        covariance = (1 - shrinkage) * within_class_cov + shrinkage * np.eye(
            len(overall_mean)
        )
        coefficients = np.linalg.solve(covariance, means.T).T
        weights = coefficients / scale
        intercept = (
            np.log(priors)
            - (coefficients * means).sum(axis=1) / 2
            - weights @ overall_mean
        )
        return cls(np.array(genre_names, dtype=object), intercept, weights)

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Add ``predicted_genre``, which is null if the model was fitted on an empty dataset."""
        if not len(self):
            return vectors.withColumn("predicted_genre", F.lit(None).cast("string"))

        def predict_genre(features: np.ndarray) -> np.ndarray:
            scores = (
                block @ self.weights.T + self.intercept
                for block in iter_blocks(features)
            )
            return self.genre[
                np.concatenate([block.argmax(axis=1) for block in scores])
            ]

        return vectors.withColumn(
            "predicted_genre", apply_numpy_udf(predict_genre, "string", "features")
        )
