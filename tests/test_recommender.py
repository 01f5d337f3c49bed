"""Tests for the rating models: small cases with known results, and model invariants."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltone.functions.ratings import MOMENTS, pearson
from reeltone.operators.recommend import top_lists
from reeltone.operators.recommend.catalog import (
    filter_to_modelled_movies,
    build_genre_preference_vectors,
)
from reeltone.operators.recommend.factors import FactorModel
from reeltone.operators.recommend.neighbors import NeighborModel
from reeltone.operators.recommend.ratings import random_split
from reeltone.plans import prediction, prediction_sql, ratings_sql
from reeltone.plans.inputs import read_ratings
from reeltone.sources.report import append_report
from reeltone.sources.tables import SCHEMAS, read_table
from tests import odd_tables
from tests.support import (
    assert_tables_equal,
    capture_physical_plans,
    rows,
    run_duckdb_sql,
)

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"
TRAIN = {
    1: {10: 1.0, 20: 2.0, 30: 1.0, 40: 5.0, 50: 3.0},
    2: {10: 2.0, 20: 3.0, 30: 3.0, 40: 4.0, 50: 3.0},
    3: {10: 3.0, 20: 4.0, 30: 2.0, 40: 3.0, 60: 4.0},
    4: {10: 4.0, 30: 2.5, 40: 1.0},
}
HELD_OUT = [(4, 20, 3.0), (4, 50, 2.0)]


@pytest.fixture
def train(spark):
    rating_rows = [
        (user, *entry) for user, history in TRAIN.items() for entry in history.items()
    ]
    return spark.createDataFrame(rating_rows, RATINGS_SCHEMA)


@pytest.fixture
def movies(spark):
    return spark.range(10, 70, 10).select(
        F.col("id").alias("movie_id"), F.lit("Chase").alias("genres")
    )


@pytest.mark.parametrize(
    ("fit_on_all", "lower_ids_only", "expected"),
    [
        (False, False, [(20, 3.5, 16.6667), (50, 0, 100)]),
        (False, True, [(20, 4.0, 33.3333), (50, 0, 100)]),
        (True, True, [(20, 4.0, 33.3333), (50, 1.0, 50)]),
    ],
)
def test_known_predictions(spark, train, movies, fit_on_all, lower_ids_only, expected):
    holdout_df = spark.createDataFrame(HELD_OUT, RATINGS_SCHEMA)
    model = NeighborModel.fit(train.union(holdout_df) if fit_on_all else train, movies)
    scored = rows(
        model.score(holdout_df, lower_ids_only), "movie_id", "prediction", "pct_error"
    )
    np.testing.assert_allclose(scored, expected, atol=1e-4)


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_candidates_are_expanded_once_without_broadcasts(spark, odd_dir, no_broadcasts):
    with capture_physical_plans(spark) as plans:
        scored = prediction.evaluate_recommender(spark, odd_dir).toArrow()
    assert sum("neighbor_id" in plan for plan in plans) == 1
    assert_tables_equal(
        scored, run_duckdb_sql(prediction_sql.EVALUATE_RECOMMENDER, odd_dir)
    )


def test_preview_returns_pairs_when_no_correlation_is_positive(train, movies):
    model = NeighborModel.fit(train.where("movie_id IN (20, 40)"), movies)
    assert model.preview() == [(1, 20, 40, 3, -1.0)]


def test_genre_preferences_support_over_a_thousand_genres(spark, train):
    movie_rows = [
        (10, None, "|".join(f"g{n:04}" for n in range(1500))),
        (60, None, "g0000|z"),
    ]
    preferences = rows(
        build_genre_preference_vectors(
            train, spark.createDataFrame(movie_rows, SCHEMAS["movies"])
        )
    )
    assert preferences[0] == (1, 1, [1.0] * 1500 + [0.0])
    assert preferences[2] == (3, 2, [1.0] + [0.5] * 1500)


def test_save_and_load_preserves_predictions(spark, odd_dir, store, tight_limits):
    assert not NeighborModel.is_saved_in(store)
    split = random_split(read_ratings(spark, odd_dir))
    model = NeighborModel.fit(split.train, read_table(spark, odd_dir, "movies"))
    model.save(store)
    actual_df = NeighborModel.load(store).predict(split.held_out)
    assert_tables_equal(actual_df.toArrow(), model.predict(split.held_out).toArrow())


def test_zero_covariance_stays_exact_with_billions_of_raters(spark):
    scale = 3_000_000_007
    moments = [
        (4 * scale, 20 * scale, 22 * scale, 164 * scale, 202 * scale, 110 * scale)
    ]
    moments_df = spark.createDataFrame(moments, list(MOMENTS))
    assert rows(moments_df.select(pearson(F.struct(*MOMENTS)))) == [(0.0,)]


def test_holdout_ratings_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    split_rows = run_duckdb_sql(ratings_sql.HOLDOUT_SPLIT, odd_dir).to_pylist()
    altered_rows = [
        (
            row["user_id"],
            row["movie_id"],
            0.5 if row["is_holdout"] else row["rating"],
            0,
        )
        for row in split_rows
    ]
    results = (
        prediction.evaluate_recommender(spark, data_dir)
        .drop("rating", "pct_error")
        .toArrow()
        for data_dir in (odd_dir, odd_tables.write(tmp_path, ratings=altered_rows))
    )
    assert_tables_equal(*results)


def test_report_rounds_half_to_even_and_appends_to_previous_runs(spark, store):
    scored_df = spark.createDataFrame(
        [(-1, 2, 4.0, 3.125 + 1e-13, 21.875 - 1e-13), (3, 4, 0.5, 0.0, 100.0)],
        f"{RATINGS_SCHEMA}, prediction double, pct_error double",
    )
    append_report(scored_df.limit(1), store)
    assert rows(append_report(scored_df, store)) == [
        (
            -1,
            2,
            "Predicted rating for user -1 and movie 2: 3.12 | real rating = 4.0 | RMSE = 21.88",
        ),
        (
            3,
            4,
            "Predicted rating for user 3 and movie 4: 0.00 | real rating = 0.5 | RMSE = 100.00",
        ),
    ]
    assert spark.read.text(f"{store.folder.path}/report").count() == 3


def assert_beats_movie_mean_baseline(predictions, data_dir):
    split = run_duckdb_sql(ratings_sql.HOLDOUT_SPLIT, data_dir).to_pandas()
    train = split[~split.is_holdout]
    baseline = predictions.movie_id.map(train.groupby("movie_id").rating.mean()).fillna(
        train.rating.mean()
    )

    def rmse(y_pred):
        return ((predictions.rating - y_pred) ** 2).mean() ** 0.5

    assert (
        len(predictions) == split.is_holdout.sum()
        and predictions.prediction.between(0.5, 5).all()
    )
    assert rmse(predictions.prediction) <= 0.95 * rmse(baseline)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_factor_model_beats_movie_mean_baseline(spark, data_root, size, store):
    data_dir = str(data_root / size)
    predictions_df = prediction.latent_factor_predictions(
        spark, data_dir, store.folder.path
    )
    assert_beats_movie_mean_baseline(predictions_df.toPandas(), data_dir)
    assert store.table("user_factors").read().columns == [
        "user_id",
        "user_factors",
        "user_bias",
    ]


def test_splitting_hot_keys_preserves_factor_predictions(spark, odd_dir, request):
    unsplit = prediction.latent_factor_predictions(spark, odd_dir).toArrow()
    assert_beats_movie_mean_baseline(unsplit.to_pandas(), odd_dir)
    request.getfixturevalue("tight_limits")
    assert_tables_equal(
        prediction.latent_factor_predictions(spark, odd_dir).toArrow(), unsplit
    )


def test_factor_model_predicts_scale_midpoint_without_training_data(train):
    assert set(rows(FactorModel.fit(train.limit(0)).predict(train), "prediction")) == {
        (2.75,)
    }


def test_null_user_id_gets_same_recommendations_as_non_null_id(spark):
    rating_rows = [
        (user, movie, rating)
        for user in (1, None)
        for movie, rating in ((1, 4.0), (2, 1.0))
    ]
    links_df = spark.createDataFrame(
        [(1, [2, 3, 4], [1.0, 0.5, 0.25]), (2, [3], [0.25])],
        "movie_id bigint, linked_ids array<bigint>, similarities array<double>",
    )
    recommendations_df = top_lists.recommend(
        spark.createDataFrame(rating_rows, RATINGS_SCHEMA), links_df
    )
    expected = [(1, 4, 4.0, 1), (2, 3, 3.0, 2)]
    assert rows(recommendations_df) == [
        (user, *entry) for user in (None, 1) for entry in expected
    ]
