"""PCA whitening of embeddings: project onto principal components and scale to unit variance.

A few directions usually dominate raw embeddings, and therefore the distances between them.
Whitening gives all directions equal weight, as similarity search and clustering assume.

Each task centres its own vectors before multiplying them, and emits one scatter matrix. These are
merged by tree aggregation, so no vectors are shuffled and only one ``dims x dims`` matrix is
collected. :mod:`reeltone.llm.eigen` computes its eigendecomposition.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions.geometry import to_arrow, to_numpy
from reeltone.functions.vectors import is_valid_vector, is_finite
from reeltone.llm.corpus import Corpus
from reeltone.llm.eigen import eigenpairs
from reeltone.llm.stored_arrays import load_arrays, save_arrays
from reeltone.operators.cluster.model_table import ModelTable

# Number of scatter matrix entries equivalent in size to one typical model row.
VALUES_PER_MODEL_ROW = 256


@dataclass(frozen=True)
class ScatterStats(ModelTable):
    """Count, mean and flattened scatter matrix, with one row per set of vectors."""

    SCHEMA = "n bigint, mean array<double>, products array<double>"

    n: np.ndarray
    mean: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> ScatterStats:
        mean, products = _center_points(vectors, np.ones(len(vectors)))
        return cls(np.array([len(vectors)]), mean, products)

    def pooled(self) -> ScatterStats:
        """Merge all rows into one by adding the within-set and between-set scatter."""
        if len(self) < 2:
            return self
        mean, between_scatter = _center_points(self.mean, self.n)
        return ScatterStats(
            self.n.sum(keepdims=True), mean, between_scatter + self.products.sum(axis=0)
        )


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on ``n`` vectors.

    The columns of ``components`` are the leading principal components. ``variances`` holds the
    corresponding eigenvalues of the covariance matrix (divisor ``n``) in descending order, and
    ``total_variance`` is the trace of that matrix.
    """

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, df: DataFrame, n_components: int | None = None, column: str = "embedding"
    ) -> Whitening:
        """Fit on all valid vectors in ``column``, keeping up to ``n_components`` components.

        A vector is valid if all its entries are finite and it has the most common length among
        such vectors (the longer on a tie). Null and empty vectors are never valid. Rows are not
        deduplicated. Zero-variance directions cannot be whitened, so the number of components is
        limited to the rank of the centred data: zero for an empty table or identical vectors.
        Components with equal variances form an arbitrary orthonormal basis of their eigenspace.
        """
        if n_components is not None and n_components < 1:
            raise ValueError(f"n_components must be at least 1, not {n_components}")
        vectors = df.select(_as_doubles(column).alias("vector"))
        dims = _most_common_length(vectors)
        if not dims:
            return cls(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
        valid_df = vectors.filter(is_valid_vector(F.col("vector"), dims))
        stats = ScatterStats.aggregate(
            valid_df, ScatterStats.of, ScatterStats.pooled, _model_row_count(dims)
        )
        n = int(stats.n[0])
        scatter = stats.products.reshape(dims, dims)
        if not np.isfinite(scatter).all():
            raise OverflowError(f"the entries of {column} are too large to be squared")
        eigenvalues, eigenvectors = eigenpairs(scatter)
        top_k = slice(n_components)
        return cls(
            n,
            stats.mean[0],
            eigenvectors[:, top_k],
            eigenvalues[top_k] / n,
            float(scatter.trace()) / n,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        arrays = load_arrays(spark, path)
        return cls(
            **{
                name: array if array.ndim else array.item()
                for name, array in arrays.items()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to ``path``, which must not already exist."""
        save_arrays(spark, path, **asdict(self))

    def explained(self) -> np.ndarray:
        """Return the explained variance ratio of each component."""
        return self.variances / self.total_variance

    def accepts(self, column: str = "embedding") -> Column:
        """Return whether the vector in ``column`` is finite and has the model's input dimension."""
        return is_valid_vector(_as_doubles(column), len(self.mean)) & F.lit(self.n > 0)

    def transform(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add a ``whitened`` column, which is null for vectors that the model does not accept."""

        def whiten(vectors: pa.Array) -> pa.Array:
            if vectors.null_count == len(vectors):
                return pa.nulls(len(vectors), pa.list_(pa.float64()))
            is_not_null = vectors.is_valid()
            indices = pc.if_else(
                is_not_null, np.cumsum(to_numpy(is_not_null)) - 1, None
            )
            return to_arrow(self._whitened(to_numpy(vectors.drop_null()))).take(indices)

        corpus = Corpus.of(df, vector=F.when(self.accepts(column), _as_doubles(column)))
        # Mark the UDF nondeterministic so the optimizer does not duplicate it in downstream filters.
        whitened = F.arrow_udf(whiten, "array<double>").asNondeterministic()("vector")
        return corpus.restore(corpus.rows.withColumn("whitened", whitened), "whitened")

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float | None:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        On the training data this is the rounding error; on new data it measures embedding drift.
        Returns None if there are no components or no accepted vectors.
        """
        n_components = len(self.variances)
        if not n_components:
            return None
        stats = ScatterStats.aggregate(
            df.filter(self.accepts(column)).select(_as_doubles(column).alias("vector")),
            lambda vectors: ScatterStats.of(self._whitened(vectors)),
            ScatterStats.pooled,
            _model_row_count(n_components),
        )
        if not len(stats):
            return None
        return float(
            np.abs(
                stats.products.reshape(n_components, n_components) / stats.n
                - np.eye(n_components)
            ).max()
        )

    def _whitened(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ (self.components / np.sqrt(self.variances))


def _as_doubles(column: str) -> Column:
    return F.col(column).cast("array<double>")


def _most_common_length(vectors: DataFrame) -> int:
    lengths = vectors.filter(is_finite(F.col("vector"))).select(
        F.size("vector").alias("dims")
    )
    counts = lengths.filter(F.col("dims") > 0).groupBy("dims").count()
    most_common = counts.orderBy(F.desc("count"), F.desc("dims")).first()
    return most_common.dims if most_common else 0


def _model_row_count(dims: int) -> int:
    return dims * dims // VALUES_PER_MODEL_ROW


def _center_points(
    points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted mean and flattened scatter matrix of ``points``.

    The first point is subtracted first, so that a constant dimension has exactly zero scatter.
    """
    offsets = points - points[0]
    mean_offset = weights @ offsets / weights.sum()
    deviations = (offsets - mean_offset) * np.sqrt(weights)[:, None]
    return (points[0] + mean_offset)[None], (deviations.T @ deviations).reshape(1, -1)
