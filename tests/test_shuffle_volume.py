"""Tests for the rating models' shuffle volume when their tables are too large to broadcast."""

import re

import numpy as np
import pytest

from reeltone import settings
from reeltone.operators.difference import SetDifference
from reeltone.operators.recommend import top_lists
from reeltone.operators.recommend.audiences import Audiences
from reeltone.operators.recommend.catalog import (
    filter_to_modelled_movies,
    build_genre_preference_vectors,
)
from reeltone.operators.recommend.factors import FactorModel
from reeltone.operators.recommend.holdout import HoldoutTableSplit
from reeltone.operators.recommend.neighbors import NeighborModel
from reeltone.operators.recommend.ratings import current_ratings
from reeltone.sources.scratch import materialize, create_small_dataframe
from reeltone.streaming.ratings import PredictionStream
from tests.support import capture_physical_plans, rows, measure_shuffle_bytes

N_USERS, N_MOVIES, HISTORY = 4000, 30, 10
N_RATINGS = N_USERS * HISTORY
N_CO_RATINGS = N_RATINGS * (HISTORY - 1) // 2


def make_synthetic_ratings(spark, n_users, n_movies, ratings_per_user):
    """Generate ratings with a per-user bias, so that movies are correlated."""
    rng = np.random.default_rng(0)
    user_ids = np.repeat(np.arange(n_users), ratings_per_user)
    movie_ids = rng.random((n_users, n_movies)).argsort()[:, :ratings_per_user].ravel()
    half_stars = 1 + user_ids % 7 + rng.integers(4, size=len(user_ids))
    schema = "user_id bigint, movie_id bigint, rating double"
    return materialize(
        create_small_dataframe(spark, schema, user_ids, movie_ids, half_stars / 2)
    )


@pytest.fixture(scope="module")
def ratings(spark):
    return make_synthetic_ratings(spark, N_USERS, N_MOVIES, HISTORY)


@pytest.fixture
def movies(spark):
    return spark.range(5000).selectExpr("id AS movie_id", "'Chase|Heist' AS genres")


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_factor_iterations_do_not_reshuffle_ratings(spark, ratings):
    model, n_bytes = measure_shuffle_bytes(spark, lambda: FactorModel.fit(ratings))
    assert (model.users.table.count(), model.movies.table.count()) == (
        N_USERS,
        N_MOVIES,
    )
    assert n_bytes < 130 * N_RATINGS


def test_links_are_not_shuffled_once_per_rating(spark, ratings):
    links_df = materialize(top_lists.build_movie_links(ratings))
    recommendations, n_bytes = measure_shuffle_bytes(
        spark, lambda: top_lists.recommend(ratings, links_df).toArrow()
    )
    assert len(recommendations) == 10 * N_USERS and n_bytes < 10 * N_RATINGS


@pytest.fixture
def model(ratings, movies):
    return NeighborModel.fit(ratings, movies)


def test_candidates_are_not_shuffled_by_movie_pair(spark, ratings, model):
    with capture_physical_plans(spark) as plans:
        predictions = model.narrowed_to(ratings).predict(ratings).toPandas()
    assert (
        len(predictions) == N_RATINGS and (predictions.n_neighbors == HISTORY - 1).all()
    )
    assert not re.search(r"hashpartitioning\(movie_a#\w+, movie_b", "".join(plans))


def test_backfill_batches_reuse_cached_links(spark, ratings, model, store):
    requests_df = ratings.where("user_id < 100").selectExpr(
        "100 * user_id + movie_id AS request_id",
        "user_id",
        "movie_id",
        "timestamp_seconds(0) AS requested_at",
    )
    job = PredictionStream(store, model)
    with capture_physical_plans(spark) as plans:
        job.backfill(requests_df)
    lookup_plans = [plan for plan in plans if "neighbor_ids" in plan]
    assert len(lookup_plans) == 3 and all(
        "InMemoryRelation\nArguments: [_bucket" in p for p in lookup_plans
    )
    assert rows(job.answers(), "n_neighbors") == [(HISTORY - 1,)] * 100 * HISTORY
    assert not model.links.packed.table.storageLevel.useMemory


def test_genres_are_counted_after_partitioning_by_user(spark, ratings, movies):
    with capture_physical_plans(spark) as plans:
        preferences = rows(
            build_genre_preference_vectors(
                ratings, movies.selectExpr("*", "NULL AS title")
            )
        )
    assert preferences == [(user, HISTORY, [1.0, 1.0]) for user in range(N_USERS)]
    assert not re.search(r"hashpartitioning\(user_id#\w+, position", "".join(plans))


def test_audience_join_shuffles_under_five_bytes_per_link(spark):
    ratings = make_synthetic_ratings(spark, 100, 5000, 200)
    links_df = spark.range(5000).selectExpr(
        "id AS movie_id",
        "transform(sequence(0, 19), i -> 250 * i + pmod(xxhash64(id, i), 250)) AS linked_ids",
        "array_repeat(0.5D, 20) AS similarities",
    )
    audiences = Audiences.of(ratings, "rating", 20_000)
    counts = audiences.meet(
        links_df.hint("broadcast"), lambda joined, *_: [[len(joined)]], "n bigint"
    )
    counts, n_bytes = measure_shuffle_bytes(spark, lambda: rows(counts))
    assert (
        np.sum(counts) == audiences.n_visits and n_bytes < 2 * 20 * audiences.n_visits
    )


@pytest.mark.parametrize("hot_key_rows", [100_000, N_RATINGS // N_MOVIES])
def test_catalog_filter_shuffles_under_three_bytes_per_rating(
    spark, ratings, movies, hot_key_rows
):
    in_catalog = "movie_id % 3 > 0 AND movie_id < 100"
    ratings = ratings.selectExpr("user_id", "nullif(movie_id, 1) AS movie_id", "rating")
    spark.conf.set(settings.HOT_KEY_ROWS.key, hot_key_rows)
    try:
        catalog_df = movies.where(in_catalog)
        filtered_df, n_bytes = measure_shuffle_bytes(
            spark, lambda: filter_to_modelled_movies(ratings, catalog_df)
        )
    finally:
        spark.conf.unset(settings.HOT_KEY_ROWS.key)
    assert (
        rows(filtered_df) == rows(ratings.where(in_catalog)) and n_bytes < 3 * N_RATINGS
    )


@pytest.fixture
def log(ratings):
    """Return a rating log with every rating plus an older one-star version of each."""
    older_df = ratings.selectExpr("user_id", "movie_id", "1D", "user_id - 1")
    return materialize(
        ratings.selectExpr("*", "user_id AS rated_at").union(older_df).repartition(4)
    )


def test_supplied_holdout_split_avoids_sort_aggregate(spark, ratings, log):
    with capture_physical_plans(spark) as plans:
        split = HoldoutTableSplit.of(
            log, log.where("user_id < 50 AND rated_at = user_id")
        )
    expected_df = ratings.selectExpr(
        "user_id", "movie_id", "if(user_id < 50, 1D, rating)"
    )
    assert rows(split.train()) == rows(expected_df)
    assert "SortAggregate" not in "".join(plans)


def test_neighbor_lookup_shuffles_under_one_byte_per_history_rating_per_target(
    spark, movies
):
    ratings = make_synthetic_ratings(spark, 30, 5000, 200)
    model = NeighborModel.fit(ratings, movies)
    n_neighbors, n_bytes = measure_shuffle_bytes(
        spark, lambda: len(model.neighbors(ratings).toArrow())
    )
    assert n_neighbors == 2 * np.sum(rows(model.pairs.table, "n_common"))
    assert n_bytes < 0.4 * 30 * 200 * 200


def test_latest_ratings_shuffle_under_four_bytes_per_row(spark, log):
    latest, n_bytes = measure_shuffle_bytes(spark, lambda: rows(current_ratings(log)))
    assert (
        latest == rows(log.where("rated_at = user_id")) and n_bytes < 4 * 2 * N_RATINGS
    )


def test_latest_ratings_treat_null_ids_as_keys_and_null_timestamps_as_oldest(spark):
    latest = [
        (None, None, 2.0, None),
        (None, 0, 3.0, -5),
        (0, None, 1.0, 7),
        (0, 0, 4.5, 0),
    ]
    older = [
        (None, None, 1.0, None),
        (None, 0, 5.0, None),
        (0, None, 5.0, 6),
        (0, 0, 4.0, 0),
    ]
    schema = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
    assert (
        rows(current_ratings(spark.createDataFrame(2 * (latest + older), schema)))
        == latest
    )


def test_lower_ids_only_prunes_links_to_higher_ids_before_shuffle(spark, movies):
    ratings = make_synthetic_ratings(spark, 60, 400, 200)
    model = NeighborModel.fit(ratings, movies)
    targets_df = ratings.where("user_id = 0")
    all_neighbors, n_unpruned_bytes = measure_shuffle_bytes(
        spark, lambda: rows(model.neighbors(targets_df))
    )
    lower_neighbors, n_bytes = measure_shuffle_bytes(
        spark, lambda: rows(model.neighbors(targets_df, True))
    )
    assert (
        lower_neighbors == [row for row in all_neighbors if row[3] < row[1]]
        and n_bytes < 0.7 * n_unpruned_bytes
    )


def test_set_difference_shuffles_under_five_bytes_per_row(spark, log):
    holdout_df = log.where("user_id < 9")
    difference, n_bytes = measure_shuffle_bytes(
        spark, lambda: SetDifference.of(log, holdout_df)
    )
    assert rows(difference.remaining()) == rows(log.where("user_id >= 9"))
    assert difference.n_matched == 2 * 9 * HISTORY and n_bytes < 5 * 2 * N_RATINGS
