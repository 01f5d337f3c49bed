"""Matrix factorization model: biases plus latent factors fitted to their residuals.

The factors are fitted by alternating least squares with the weighted regularisation of Zhou et al.
(2008). The ratings are partitioned by user once. Each iteration sends every user partition the
factors of its movies, solves for its users locally, and aggregates the result directly into the
movies' normal equations. Ratings are therefore never reshuffled, and unlike in MLlib's ALS, a movie
with a third of all ratings is distributed like any other and still has one factor vector.

An *observation* is the fixed side's factor vector followed by the residual. The *sums* of a set of
observations are the upper triangle of their Gram matrix, with the last entry replaced by the count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.draws import SEED
from reeltone.functions.geometry import to_arrow, to_numpy
from reeltone.functions.ratings import RATING_SCALE, clip_to_scale
from reeltone.functions.runs import (
    flatten_lists,
    list_lengths,
    lookup_indices,
    run_lengths,
    run_starts,
    iter_run_aligned_slices,
)
from reeltone.operators.parcels import (
    BUCKET_COLUMN,
    choose_bucket_count,
    hash_bucket,
    repartition_by_bucket,
)
from reeltone.operators.recommend.audiences import Audiences
from reeltone.operators.recommend.biases import BiasModel
from reeltone.operators.recommend.ratings import RATING_KEY
from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.scratch import (
    cached,
    materialize_with_metrics,
    release_unused_shuffles,
)

BIAS_ITERATIONS = 2
SCALE_MIDPOINT = (RATING_SCALE[0] + RATING_SCALE[-1]) / 2
# Number of observations per slice when computing outer products.
SLICE_ROWS = 32_768


@dataclass(frozen=True)
class FactorModel:
    """A bias model plus lookup tables of ``user_factors`` and ``movie_factors``."""

    biases: BiasModel
    users: SkewAwareLookup
    movies: SkewAwareLookup

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        rank: int = 8,
        regularization: float = 0.15,
        iterations: int = 6,
    ) -> FactorModel:
        """Fit ``rank`` factors per user and movie, initialised from a hash of the movie id."""
        biases = BiasModel.fit(ratings, BIAS_ITERATIONS)
        residual = (F.col("rating") - F.col("baseline")).alias("residual")
        residuals, (n_ratings,) = materialize_with_metrics(
            biases.with_baseline(ratings).select(*RATING_KEY, residual), F.count("*")
        )
        user_partitions = Audiences.of(residuals, "residual", n_ratings)
        als_step = _Iteration(rank, regularization)
        initial_values = (
            F.xxhash64("movie_id", F.lit(SEED + i)) / 2.0**64 for i in range(rank)
        )
        initial_factors = biases.movies.table.select(
            "movie_id", F.array(*initial_values).alias("movie_factors")
        )
        movie_factors = SkewAwareLookup.computed(initial_factors, "movie_id")
        with cached(user_partitions.ratings.table):
            for _ in range(iterations):
                release_unused_shuffles(ratings.sparkSession)
                previous_factors, movie_factors = movie_factors, als_step.movies(
                    user_partitions, movie_factors
                )
            return cls(
                biases, als_step.users(user_partitions, previous_factors), movie_factors
            )

    def predict(self, targets: DataFrame) -> DataFrame:
        """Add a ``prediction`` clipped to the rating scale. Unseen ids use only the biases."""
        joined = self.biases.with_baseline(targets)
        joined = self.movies.attach(self.users.attach(joined, "left"), "left")
        products = F.zip_with(
            "user_factors", "movie_factors", lambda user, movie: user * movie
        )
        dot_product = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
        estimate = F.coalesce("baseline", F.lit(SCALE_MIDPOINT)) + F.coalesce(
            dot_product, F.lit(0.0)
        )
        return joined.select(
            *targets.columns, clip_to_scale(estimate).alias("prediction")
        )


@dataclass(frozen=True)
class _Iteration:
    """One ALS iteration, starting from the previous iteration's movie factors."""

    rank: int
    regularization: float

    @property
    def n_sums(self) -> int:
        return (self.rank + 1) * (self.rank + 2) // 2

    def users(
        self, user_partitions: Audiences, movie_factors: SkewAwareLookup
    ) -> SkewAwareLookup:
        """Solve for each user's factors, holding ``movie_factors`` fixed."""

        def solve_partition(
            fixed_factors: pa.Table, user_ids: np.ndarray, *columns: np.ndarray
        ) -> tuple:
            return user_ids[run_starts(user_ids)], to_arrow(
                self._user_factors(fixed_factors, user_ids, *columns)
            )

        schema = "user_id bigint, user_factors array<double>"
        return SkewAwareLookup.computed(
            user_partitions.meet(movie_factors.table, solve_partition, schema),
            "user_id",
        )

    def movies(
        self, user_partitions: Audiences, movie_factors: SkewAwareLookup
    ) -> SkewAwareLookup:
        """Solve for each movie's factors, given the user factors that :meth:`users` computes."""
        schema = "movie_id bigint, terms array<double>"
        terms = user_partitions.meet(movie_factors.table, self._movie_terms, schema)
        n_buckets = choose_bucket_count(
            terms.sparkSession, user_partitions.n_visits, self.n_sums
        )
        bucketed = repartition_by_bucket(
            terms.withColumn(BUCKET_COLUMN, hash_bucket("movie_id", n_buckets)),
            n_buckets,
        )
        updated_factors = bucketed.groupBy(BUCKET_COLUMN).applyInArrow(
            lambda table: self._movie_factors(table),
            "movie_id bigint, movie_factors array<double>",
        )
        return SkewAwareLookup.computed(updated_factors, "movie_id")

    def _user_factors(
        self,
        fixed_factors: pa.Table,
        user_ids: np.ndarray,
        movie_ids: np.ndarray,
        residuals: np.ndarray,
    ) -> np.ndarray:
        movie_factors = to_numpy(fixed_factors["movie_factors"])
        solutions = []
        movie_idx = lookup_indices(movie_ids, to_numpy(fixed_factors["movie_id"]))
        for rows in iter_run_aligned_slices(user_ids, SLICE_ROWS):
            observations = np.column_stack(
                [movie_factors[movie_idx[rows]], residuals[rows]]
            )
            solutions.append(self._solve(self._sums(user_ids[rows], observations)))
        return np.concatenate(solutions)

    def _movie_terms(
        self,
        fixed_factors: pa.Table,
        user_ids: np.ndarray,
        movie_ids: np.ndarray,
        residuals: np.ndarray,
    ) -> tuple[np.ndarray, pa.ChunkedArray]:
        """Return a user partition's sums for each movie, or the raw observations if smaller."""
        user_factors = self._user_factors(fixed_factors, user_ids, movie_ids, residuals)
        user_idx = np.repeat(
            np.arange(len(user_factors)),
            run_lengths(run_starts(user_ids), len(user_ids)),
        )
        order, ids, terms = np.argsort(movie_ids), [], []
        for chunk in iter_run_aligned_slices(movie_ids[order], SLICE_ROWS):
            rows = order[chunk]
            keys = movie_ids[rows]
            observations = np.column_stack(
                [user_factors[user_idx[rows]], residuals[rows]]
            )
            counts = run_lengths(run_starts(keys), len(keys))
            is_summed = np.repeat(counts * (self.rank + 1) >= self.n_sums, counts)
            sums = self._sums(keys[is_summed], observations[is_summed])
            ids += [np.unique(keys[is_summed]), keys[~is_summed]]
            terms += [to_arrow(sums), to_arrow(observations[~is_summed])]
        return np.concatenate(ids), pa.chunked_array(list(filter(len, terms)))

    def _movie_factors(self, table: pa.Table) -> pa.Table:
        table, solutions = table.sort_by("movie_id"), []
        movie_ids = to_numpy(table["movie_id"])
        for rows in iter_run_aligned_slices(movie_ids, SLICE_ROWS):
            terms = table["terms"][rows]
            unique_ids, movie_idx = np.unique(movie_ids[rows], return_inverse=True)
            is_summed = list_lengths(terms) == self.n_sums
            observations = flatten_lists(terms.filter(~is_summed)).reshape(
                -1, self.rank + 1
            )
            partial_sums = flatten_lists(terms.filter(is_summed)).reshape(
                -1, self.n_sums
            )
            sums = np.zeros((len(unique_ids), self.n_sums))
            starts = run_starts(movie_idx[is_summed])
            sums[movie_idx[is_summed][starts]] = np.add.reduceat(partial_sums, starts)
            sums[np.unique(movie_idx[~is_summed])] += self._sums(
                movie_idx[~is_summed], observations
            )
            solutions.append(self._solve(sums))
        factors = to_arrow(np.concatenate(solutions))
        return pa.table(
            {"movie_id": movie_ids[run_starts(movie_ids)], "movie_factors": factors}
        )

    def _sums(self, keys: np.ndarray, observations: np.ndarray) -> np.ndarray:
        """Compute the normal-equation sums for each run of equal ``keys``."""
        columns = np.ascontiguousarray(observations.T)
        starts = run_starts(keys)
        *index_pairs, _ = zip(*np.triu_indices(self.rank + 1), strict=True)
        products = (
            np.add.reduceat(columns[i] * columns[j], starts) for i, j in index_pairs
        )
        return np.array([*products, run_lengths(starts, len(keys))]).T

    def _solve(self, sums: np.ndarray) -> np.ndarray:
        row_idx, col_idx = np.triu_indices(self.rank + 1)
        gram = np.empty((len(sums), self.rank + 1, self.rank + 1))
        gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = sums
        l2_penalty = self.regularization * gram[:, -1:, -1:] * np.eye(self.rank)
        return np.linalg.solve(gram[:, :-1, :-1] + l2_penalty, gram[:, :-1, -1:])[
            :, :, 0
        ]
