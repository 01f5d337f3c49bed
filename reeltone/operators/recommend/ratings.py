"""Deduplicate the rating log into current ratings and split them into train and test sets."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.draws import SEED, is_sampled
from reeltone.functions.ratings import to_half_stars, is_valid_rating
from reeltone.operators.ordering import exact_quantile
from reeltone.operators.packed_groups import max_and_sum_by_key
from reeltone.operators.skew import SkewAwareLookup
from reeltone.operators.upsert import upsert
from reeltone.sources.scratch import materialize, materialize_with_metrics

RATING_KEY = ["user_id", "movie_id"]
# For each user-movie pair, the rating that sorts highest by these columns is the current one.
RECENCY_ORDER = ["rated_at", "rating"]
HOLDOUT_FRACTION = 0.1


class TrainTestSplit(NamedTuple):
    """Ratings split into a training set and a holdout set."""

    train: DataFrame
    held_out: DataFrame
    n_train: int
    n_held_out: int

    @classmethod
    def of(cls, flagged: DataFrame) -> TrainTestSplit:
        """Split ratings on their ``is_holdout`` column. Both sets read the same checkpoint."""
        is_holdout = F.col("is_holdout")
        predicates = (~is_holdout, is_holdout)
        flagged, counts = materialize_with_metrics(
            flagged, *map(F.count_if, predicates)
        )
        return cls(
            *(flagged.filter(predicate).drop("is_holdout") for predicate in predicates),
            *counts,
        )


def current_ratings(log: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie, breaking ties by the highest rating.

    The ``log`` is counted eagerly to size the shuffle, so it should be cheap to read twice.
    """
    rating = F.col("rating")
    half_stars = to_half_stars(rating).alias("rating")
    valid = log.filter(is_valid_rating(rating)).select(
        *RATING_KEY, half_stars, "rated_at"
    )
    latest = max_and_sum_by_key(valid, RATING_KEY, RECENCY_ORDER)
    return latest.withColumn("rating", (rating / 2).cast(log.schema["rating"].dataType))


def upsert_ratings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert an ``incoming`` log into the ``existing`` ratings, adding each pair's ``change``.

    An incoming rating that is older than the existing one is ignored.
    """
    return upsert(
        existing, current_ratings(incoming), RATING_KEY, newer_by=RECENCY_ORDER
    )


def get_rating_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``incoming`` current ratings that are new or supersede an ``existing`` one.

    Adds ``previous_rating``, which is null for a new pair.
    """
    previous = existing.select(*RATING_KEY, F.struct(*RECENCY_ORDER).alias("previous"))
    return (
        incoming.join(previous, RATING_KEY, "left")
        .filter(F.isnull("previous") | (F.struct(*RECENCY_ORDER) > F.col("previous")))
        .select(
            *RATING_KEY,
            "rating",
            "rated_at",
            F.col("previous.rating").alias("previous_rating"),
        )
    )


def mark_holdout(
    ratings: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_holdout``, sampling about ``fraction`` of the pairs deterministically by id."""
    return ratings.withColumn(
        "is_holdout", is_sampled(fraction, *RATING_KEY, seed=seed)
    )


def random_split(
    ratings: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> TrainTestSplit:
    """Hold out about ``fraction`` of the ratings."""
    return TrainTestSplit.of(
        mark_holdout(ratings.select(*RATING_KEY, "rating"), fraction, seed)
    )


def temporal_split(
    ratings: DataFrame, train_fraction: Fraction = Fraction(9, 10)
) -> TrainTestSplit:
    """Train on the oldest ``train_fraction`` of the ratings, including ties at the cutoff time."""
    ratings = materialize(ratings)
    cutoff = exact_quantile(ratings, "rated_at", train_fraction)
    return TrainTestSplit.of(
        ratings.withColumn("is_holdout", F.col("rated_at") > F.lit(cutoff))
    )


def rating_means(ratings: DataFrame, key: str) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_rating`` grouped by ``key``."""
    return ratings.groupBy(key).agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )


def overall_mean(ratings: DataFrame) -> float | None:
    """Return the mean of all ratings, or None if there are none."""
    return ratings.agg(F.avg("rating")).collect()[0][0]


def collect_rating_lists(log: DataFrame, users: DataFrame) -> DataFrame:
    """Collect the current ratings of each distinct user in ``users`` into lists sorted by movie.

    Each movie appears at most once per list, so its length is bounded by the catalog size.
    """
    user_lookup = SkewAwareLookup.computed(
        users.select("user_id").dropna().distinct(), "user_id"
    )
    if user_lookup.is_small():
        ratings = current_ratings(user_lookup.attach(log, "left_semi"))
    else:
        # Salting cannot separate identical rows, so deduplicate before the shuffle join.
        ratings = user_lookup.attach(materialize(current_ratings(log)), "left_semi")
    entries = ratings.select("user_id", F.struct("movie_id", "rating").alias("entry"))
    return (
        entries.unionByName(user_lookup.table, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("entry")).alias("history"))
        .select(
            "user_id",
            F.size("history").cast("bigint").alias("n_movies"),
            F.col("history.movie_id").alias("movie_ids"),
            F.col("history.rating").alias("ratings"),
        )
    )
