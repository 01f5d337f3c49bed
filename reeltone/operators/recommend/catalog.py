"""Movie catalog transformations, and joins and aggregations of ratings against the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone import settings
from reeltone.functions.numeric import total
from reeltone.functions.ratings import parse_genres
from reeltone.operators.ordering import with_row_index
from reeltone.operators.recommend.ratings import RATING_KEY, rating_means
from reeltone.operators.skew import SkewSplit, SkewAwareLookup, find_hot_keys
from reeltone.sources.scratch import materialize_with_metrics


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return one row per movie and genre, dropping movies without genres."""
    return movies.select(
        "movie_id", "title", F.explode(parse_genres(F.col("genres"))).alias("genre")
    )


def modelled_movies(movies: DataFrame) -> DataFrame:
    """Return the movies eligible for similarity scoring: those with non-empty ``genres``."""
    return movies.filter(F.col("genres") != "")


def filter_to_modelled_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Filter ``ratings`` to the movies in :func:`modelled_movies`."""
    return SkewAwareLookup.computed(
        modelled_movies(movies).select("movie_id"), "movie_id"
    ).filter(ratings)


def ratings_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per rating and genre, including the movie title."""
    joined = _genre_lookup(movies, "title").attach(ratings)
    genre = F.explode("genres").alias("genre")
    return joined.select(*RATING_KEY, genre, "title", "rating", "rated_at")


def movie_means(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the title, ``n_ratings`` and ``mean_rating`` of each modelled movie with ratings."""
    titles = modelled_movies(movies).select("movie_id", "title")
    return titles.join(rating_means(ratings, "movie_id"), "movie_id")


def center_on_movie_means(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ratings of modelled movies with ``mean_rating`` and ``centered`` (rating minus mean)."""
    means = movie_means(ratings, movies).select("movie_id", "mean_rating")
    centered = (F.col("rating") - F.col("mean_rating")).alias("centered")
    with_means = SkewAwareLookup.computed(means, "movie_id").attach(ratings)
    return with_means.select(*RATING_KEY, "rating", "mean_rating", centered)


def genre_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute movie, rating and distinct user counts, mean and population stddev per genre."""
    rating = F.col("rating")
    per_user = (
        _genre_lookup(movies)
        .attach(ratings)
        .select("user_id", "rating", F.explode("genres").alias("genre"))
        .groupBy("genre", "user_id")
        .agg(
            F.count("*").alias("n"),
            F.sum(rating).alias("stars"),
            F.sum(rating * rating).alias("squares"),
        )
    )
    movie_genres = explode_genres(movies).select("genre", "movie_id")
    n = F.sum("n")
    rating_sum = F.sum("stars")
    sum_of_squares = F.sum("squares")
    return (
        per_user.unionByName(movie_genres, allowMissingColumns=True)
        .groupBy("genre")
        .agg(
            F.count("movie_id").alias("n_movies"),
            total("n").alias("n_ratings"),
            F.count("user_id").alias("n_users"),
            (rating_sum / n).alias("mean_rating"),
            (F.sqrt(n * sum_of_squares - rating_sum * rating_sum) / n).alias(
                "stddev_rating"
            ),
        )
    )


def build_genre_preference_vectors(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build a ``features`` vector per user with the fraction of their ratings in each genre.

    Only ratings of movies with a genre are included; ``n_ratings`` is their count. Vector indices
    follow the sorted genre names, which stay in a DataFrame to support any number of genres.
    Ratings are partitioned by user before genres are counted, so each task aggregates few users.
    """
    movie_genres = explode_genres(movies).drop("title")
    genre_index = with_row_index(movie_genres.select("genre").distinct(), ["genre"])
    # Every rating is also counted at sentinel position -1, which yields the user's total.
    positions = F.array_append(F.collect_list("position"), -1).alias("positions")
    encoded = (
        SkewAwareLookup.computed(genre_index, "genre")
        .attach(movie_genres)
        .groupBy("movie_id")
        .agg(positions)
    )
    counts = F.map_from_entries(F.collect_list(F.struct("position", "count")))
    fractions = F.transform(
        F.array_repeat(F.lit(0.0), genre_index.count()),
        lambda zero, position: F.coalesce(
            F.col("counts")[position] / F.col("n_ratings"), zero
        ),
    )

    def compute_preferences(df: DataFrame) -> DataFrame:
        return (
            df.select("user_id", F.explode("positions").alias("position"))
            .groupBy("user_id", "position")
            .count()
            .groupBy("user_id")
            .agg(F.max("count").alias("n_ratings"), counts.alias("counts"))
            .select("user_id", "n_ratings", fractions.alias("features"))
        )

    ratings, (n_ratings,) = materialize_with_metrics(
        ratings.select(*RATING_KEY), F.count("*")
    )
    user_genres = (
        SkewAwareLookup.computed(encoded, "movie_id")
        .attach(ratings)
        .select("user_id", "positions")
    )
    by_user = SkewSplit.split(
        user_genres, ["user_id"], find_hot_keys(ratings, ["user_id"])
    )
    return by_user.in_place(
        compute_preferences,
        settings.estimate_partitions(ratings.sparkSession, n_ratings),
    )


def _with_genre_list(movies: DataFrame) -> DataFrame:
    return movies.withColumn("genres", parse_genres(F.col("genres"))).filter(
        F.size("genres") > 0
    )


def _genre_lookup(movies: DataFrame, *columns: str) -> SkewAwareLookup:
    movie_genres = _with_genre_list(movies).select("movie_id", "genres", *columns)
    return SkewAwareLookup.computed(movie_genres, "movie_id")
