"""Ratings bucketed by user, for computations that need per-movie data for each rating.

A regular join would replicate a movie's row for each of its ratings and shuffle every copy.
Instead, users are hashed into bounded-size buckets called *audiences*, and a movie's row is sent
once to each audience that rated it. A user's ratings are co-located, with at most one per movie.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.numeric import total
from reeltone.functions.runs import encode_rows
from reeltone.operators.parcels import (
    BUCKET_COLUMN,
    PackedRows,
    Parcels,
    choose_bucket_count,
    hash_bucket,
)
from reeltone.operators.recommend.ratings import RATING_KEY
from reeltone.sources.scratch import materialize_with_metrics

# Values held in task memory per rating: three columns plus three indices.
VALUES_PER_RATING = 6


@dataclass(frozen=True)
class Audiences:
    """Packed ``ratings`` and a routing table from each movie to the audiences that rated it.

    ``n_visits`` is the total number of (movie, audience) pairs in ``routes``.
    """

    ratings: Parcels
    routes: DataFrame
    n_visits: int

    @classmethod
    def of(cls, ratings: DataFrame, value: str, n_ratings: int) -> Audiences:
        """Bucket the ``value`` column by user, dropping rows with nulls.

        ``ratings`` should be cheap to scan twice.
        """
        ratings = ratings.select(*RATING_KEY, value).dropna()
        n_audiences = choose_bucket_count(
            ratings.sparkSession, n_ratings, VALUES_PER_RATING
        )
        routes, (n_routes,) = materialize_with_metrics(
            ratings.select(
                "movie_id", hash_bucket("user_id", n_audiences).alias("audience")
            )
            .distinct()
            .groupBy("movie_id")
            .agg(F.collect_list("audience").alias("audiences")),
            total(F.size("audiences")),
        )
        return cls(Parcels.of(ratings, RATING_KEY, n_audiences), routes, n_routes)

    def meet(
        self, movies: DataFrame, func: Callable[..., Sequence], schema: str
    ) -> DataFrame:
        """Cogroup with ``movies`` and call ``func`` for each audience that rated any of them.

        ``func`` receives the matching rows of ``movies``, then the user IDs, movie IDs and values
        of all the audience's ratings, sorted by user. It must return columns matching ``schema``.
        """

        def sort_and_apply(movie_rows: pa.Table, *ratings: np.ndarray) -> Sequence:
            order = np.argsort(encode_rows(*ratings[:2]))
            for column in ratings:
                column[:] = column[order]
            return func(movie_rows, *ratings)

        replicated = movies.join(self.routes, "movie_id").withColumn(
            BUCKET_COLUMN, F.explode("audiences")
        )
        sort_cols = ["movie_id"]
        packed = PackedRows.of(
            replicated.drop("audiences"), self.ratings.n_buckets, sort_cols, sort_cols
        )
        return self.ratings.meet(packed, sort_and_apply, schema)
