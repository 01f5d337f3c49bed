"""K-core filtering: keep only the users and movies that meet a minimum rating count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.scratch import materialize_with_metrics

MIN_USER_RATINGS = 20
MIN_MOVIE_RATINGS = 5


def extract_dense_core(
    ratings: DataFrame,
    min_user: int = MIN_USER_RATINGS,
    min_movie: int = MIN_MOVIE_RATINGS,
) -> DataFrame:
    """Return the largest subset with at least ``min_user`` ratings per user and ``min_movie`` per movie.

    Adds ``user_ratings`` and ``movie_ratings``, both counted within the core. Users and movies
    below their threshold are filtered out alternately until convergence, with no iteration limit.
    Each iteration shuffles only counts, and ``ratings`` should be cheap to rescan.
    """
    thresholds = {"user": min_user, "movie": min_movie}
    columns = ratings.columns
    n_ratings = None
    while True:
        core = ratings.select(*columns)
        for entity, threshold in thresholds.items():
            counts = core.groupBy(f"{entity}_id").agg(F.count("*").alias("n_rows"))
            eligible = SkewAwareLookup.computed(
                counts.filter(F.col("n_rows") >= threshold), f"{entity}_id"
            )
            filtered = eligible.attach(core, loads=eligible.table)
            core = filtered.select(
                *core.columns, F.col("n_rows").alias(f"{entity}_ratings")
            )
        prev_n_ratings = n_ratings
        ratings, (n_ratings,) = materialize_with_metrics(core, F.count("*"))
        if n_ratings in (0, prev_n_ratings):
            return ratings
