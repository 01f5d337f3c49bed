"""Queries that validate, profile and prepare the ratings and the catalog."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.operators.recommend import catalog
from reeltone.operators.recommend.audit import audit_ratings
from reeltone.operators.recommend.dense_core import (
    MIN_MOVIE_RATINGS,
    MIN_USER_RATINGS,
    extract_dense_core,
)
from reeltone.operators.recommend.ratings import (
    TrainTestSplit,
    mark_holdout,
    collect_rating_lists,
    rating_means,
)
from reeltone.plans.inputs import read_movies, read_ratings
from reeltone.sources.scratch import materialize
from reeltone.sources.store import OutputStore
from reeltone.sources.tables import SCHEMAS, read_table

logger = logging.getLogger(__name__)


def ratings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate and conflicting ratings, and mismatches with the catalog."""
    return audit_ratings(
        read_table(spark, data_dir, "ratings"), read_movies(spark, data_dir)
    )


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalog into one row per movie and genre."""
    return catalog.explode_genres(read_movies(spark, data_dir))


def ratings_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest ratings to movie titles and genres, with one row per rating and genre."""
    return catalog.ratings_by_genre(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def movie_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating for each rated movie in the catalog."""
    return catalog.movie_means(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center the latest ratings by subtracting each movie's mean."""
    ratings = materialize(read_ratings(spark, data_dir).drop("rated_at"))
    return catalog.center_on_movie_means(ratings, read_movies(spark, data_dir))


def genre_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's user count and the mean and standard deviation of its ratings."""
    return catalog.genre_profile(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def holdout_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deterministically assign 10% of the latest ratings to the holdout set.

    Writes the splits to ``training_ratings`` and ``held_out_ratings`` and logs their row counts.
    """
    store = OutputStore(spark, out_dir)
    split = TrainTestSplit.of(mark_holdout(read_ratings(spark, data_dir)))
    logger.info(
        "%d ratings are held out and %d are for training",
        split.n_held_out,
        split.n_train,
    )
    train = store.save("training_ratings", split.train).withColumn(
        "is_holdout", F.lit(False)
    )
    held_out = store.save("held_out_ratings", split.held_out).withColumn(
        "is_holdout", F.lit(True)
    )
    return train.unionByName(held_out)


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean rating of the training and holdout sets to check for bias."""
    return rating_means(mark_holdout(read_ratings(spark, data_dir)), "is_holdout")


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the rated movies and ratings for each user with a prediction request."""
    requests = read_table(spark, data_dir, "score_requests")
    return collect_rating_lists(read_table(spark, data_dir, "ratings"), requests)


def dense_ratings_core(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_user: int = MIN_USER_RATINGS,
    min_movie: int = MIN_MOVIE_RATINGS,
) -> DataFrame:
    """Return the largest subset of ratings that meets the per-user and per-movie minimums.

    The defaults are 20 ratings per user and 5 per movie. Writes ``core_ratings`` with the same
    schema as the ratings table.
    """
    ratings = materialize(read_ratings(spark, data_dir))
    modelled_ratings = catalog.filter_to_modelled_movies(
        ratings, read_movies(spark, data_dir)
    )
    core_ratings = extract_dense_core(modelled_ratings, min_user, min_movie)
    OutputStore(spark, out_dir).table("core_ratings", SCHEMAS["ratings"]).write(
        core_ratings
    )
    return core_ratings
