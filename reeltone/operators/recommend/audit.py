"""Data quality checks for the raw rating log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.functions.numeric import total
from reeltone.functions.ratings import is_valid_rating
from reeltone.operators.recommend.ratings import RATING_KEY
from reeltone.sources.scratch import materialize

EXPECTED_RATINGS_PER_USER = 20


def audit_ratings(raw_ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per check, with ``check_name`` and count ``n``, in a single scan of the log.

    * ``rows``, ``null_rating``, ``off_scale``: total rows, null ratings and off-scale ratings.
    * ``repeated_rows``: exact duplicates, excluding the first occurrence.
    * ``rerated_pairs``: user-movie pairs with multiple distinct valid rows.
    * ``conflicting_pairs``: pairs with different valid ratings at their latest timestamp.
    * ``unlisted_movie_rows``: rows whose movie is missing from the catalog.
    * ``unrated_movies``: catalog movies with no valid rating.
    * ``users_under_20``: users with valid ratings for fewer than 20 movies.
    """
    rating = F.col("rating")
    n_copies = F.col("copies")
    is_valid = is_valid_rating(rating)

    def max_at_latest_timestamp(value: Column) -> Column:
        return F.max(F.when(is_valid, F.struct("rated_at", value.alias("value"))))[
            "value"
        ]

    per_pair = materialize(
        raw_ratings.groupBy(*RATING_KEY, "rating", "rated_at")
        .agg(F.count("*").alias("copies"))
        .groupBy(*RATING_KEY)
        .agg(
            F.sum(n_copies).alias("n_rows"),
            F.sum(F.when(rating.isNull(), n_copies)).alias("n_null"),
            F.sum(F.when(rating.isNotNull() & ~is_valid, n_copies)).alias(
                "n_off_scale"
            ),
            F.count("*").alias("n_distinct"),
            F.count_if(is_valid).alias("n_valid"),
            (
                max_at_latest_timestamp(rating) != -max_at_latest_timestamp(-rating)
            ).alias("conflicts"),
        )
    )
    per_movie = (
        per_pair.select("movie_id", "n_rows", "n_valid")
        .unionByName(
            movies.select("movie_id", F.lit(1).alias("listed")),
            allowMissingColumns=True,
        )
        .groupBy("movie_id")
        .agg(*(total(name).alias(name) for name in ("n_rows", "n_valid", "listed")))
    )
    per_user = per_pair.groupBy("user_id").agg(
        F.count_if(F.col("n_valid") > 0).alias("n_movies")
    )

    row_checks = _count_checks(
        per_pair,
        rows=total("n_rows"),
        null_rating=total("n_null"),
        off_scale=total("n_off_scale"),
        repeated_rows=total(F.col("n_rows") - F.col("n_distinct")),
        rerated_pairs=F.count_if(F.col("n_valid") > 1),
        conflicting_pairs=F.count_if("conflicts"),
    )
    movie_checks = _count_checks(
        per_movie,
        unlisted_movie_rows=total(F.when(F.col("listed") == 0, F.col("n_rows"))),
        unrated_movies=F.count_if((F.col("listed") > 0) & (F.col("n_valid") == 0)),
    )
    user_checks = _count_checks(
        per_user,
        users_under_20=F.count_if(F.col("n_movies") < EXPECTED_RATINGS_PER_USER),
    )
    return row_checks.union(movie_checks).union(user_checks)


def _count_checks(df: DataFrame, **checks: Column) -> DataFrame:
    counts = df.agg(*(expr.alias(name) for name, expr in checks.items()))
    return counts.unpivot([], list(checks), "check_name", "n")
