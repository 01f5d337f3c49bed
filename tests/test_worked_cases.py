"""Test the rating reports on small inputs with hand-computed expected results."""

from itertools import count

import pytest

from reeltone.operators.recommend import top_lists
from reeltone.operators.recommend.audit import audit_ratings
from reeltone.operators.recommend.biases import BiasModel
from reeltone.operators.recommend.dense_core import extract_dense_core
from reeltone.operators.recommend.neighbors import NeighborModel
from reeltone.sources.scratch import create_small_dataframe
from reeltone.sources.tables import SCHEMAS
from tests.support import rows

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"
# Movie 20 has similarity 1 with movie 10 and 0.5 with movie 30, each over three common raters.
TRAIN = [
    *(
        (user, 10, rating)
        for user, rating in zip((1, 2, 3, 4), (1, 2, 3, 4), strict=True)
    ),
    *((user, 20, rating) for user, rating in zip((1, 2, 3), (2, 3, 4), strict=True)),
    *(
        (user, 30, rating)
        for user, rating in zip((1, 2, 3, 4), (1, 3, 2, 2.5), strict=True)
    ),
]
# The first rating is predicted as (1 * 4 + 0.5 * 2.5) / 1.5 = 3.5; the second has no neighbors.
HELD_OUT = [(4, 20, 3.0), (5, 10, 2.0)]
EXPECTED_RMSE = ((0.5**2 + 2**2) / 2) ** 0.5


def table(spark, schema, records):
    return create_small_dataframe(spark, schema, *zip(*records, strict=True))


def assert_rows_approx_equal(df, *expected):
    assert rows(df) == [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def movies(spark):
    return table(
        spark,
        SCHEMAS["movies"],
        [(movie_id, None, "Chase") for movie_id in (10, 20, 30, 40)],
    )


@pytest.fixture(scope="module")
def model(spark, movies):
    return NeighborModel.fit(table(spark, RATINGS_SCHEMA, TRAIN), movies)


def test_biases_after_one_iteration(spark):
    # The global mean is 3. Movie biases: (2 + 0) / 3 and -2 / 2.
    # User biases: (4/3 - 1) / 3 and (-2/3) / 2.
    ratings_df = table(spark, RATINGS_SCHEMA, [(1, 10, 5), (1, 20, 1), (2, 10, 3)])
    targets_df = table(
        spark, "user_id bigint, movie_id bigint", [(1, 10), (2, 20), (3, 30)]
    )
    assert_rows_approx_equal(
        BiasModel.fit(ratings_df, iterations=1, damping=1).predict(targets_df),
        (1, 10, 1 / 9, 2 / 3, 3 + 1 / 9 + 2 / 3),
        (2, 20, -1 / 3, -1, 3 - 1 / 3 - 1),
        (3, 30, 0, 0, 3),
    )


def test_recommendations_hit_rates_and_exposure(spark, movies):
    ratings_df = table(spark, RATINGS_SCHEMA, TRAIN)
    recommendations_df = top_lists.recommend(
        ratings_df, top_lists.build_movie_links(ratings_df, min_common=3)
    )
    assert_rows_approx_equal(recommendations_df, (4, 1, 20, 3.5, 2))
    liked_df = top_lists.get_liked_pairs(
        table(spark, RATINGS_SCHEMA, [(4, 20, 4), (4, 40, 5), (5, 10, 4), (6, 10, 1)])
    )
    assert_rows_approx_equal(
        top_lists.compute_hit_rates(recommendations_df, liked_df, [1]),
        (1, 2, 3, 1, 0.5),
    )
    assert_rows_approx_equal(
        top_lists.compute_exposure(recommendations_df, ratings_df, movies),
        (10, 4, 0, 0.25, 0.75),
        (20, 3, 1, 0.25, 0.75),
        (30, 4, 0, 0.25, 0.75),
        (40, 0, 0, 0.25, 0.75),
    )


def test_audit_counts_data_quality_issues(spark, movies):
    raw_ratings = [
        (1, 10, 3, 5),
        (1, 10, 3, 5),
        (1, 10, 4, 5),
        (1, 20, 2, 1),
        (1, 20, 5, 2),
        (2, 30, None, 1),
        (2, 30, 3.7, 1),
        (3, 99, 1, 1),
    ]
    assert dict(
        rows(audit_ratings(table(spark, SCHEMAS["ratings"], raw_ratings), movies))
    ) == {
        "rows": 8,
        "null_rating": 1,
        "off_scale": 1,
        "repeated_rows": 1,
        "rerated_pairs": 2,
        "conflicting_pairs": 1,
        "unlisted_movie_rows": 1,
        "unrated_movies": 2,
        "users_under_20": 3,
    }


def test_dense_core_iteratively_prunes_sparse_chain(spark):
    core_ratings = [(user, movie, 3) for user in (0, 1) for movie in (0, 1)]
    chain_ratings = [
        (user, movie, 3) for user in range(2, 7) for movie in (user - 1, user)
    ]
    core_df = extract_dense_core(
        table(spark, RATINGS_SCHEMA, core_ratings + chain_ratings),
        min_user=2,
        min_movie=2,
    )
    assert_rows_approx_equal(core_df, *((*rating, 2, 2) for rating in core_ratings))
