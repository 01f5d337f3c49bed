"""Queries that predict ratings and recommend movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltone.jobs import recommender, supplied_holdout
from reeltone.operators.recommend import evaluation, top_lists
from reeltone.operators.recommend.biases import BiasModel
from reeltone.operators.recommend.catalog import (
    modelled_movies,
    filter_to_modelled_movies,
)
from reeltone.operators.recommend.cross_validation import cross_validate
from reeltone.operators.recommend.factors import FactorModel
from reeltone.operators.recommend.holdout import HoldoutTableSplit, accuracy_by_leakage
from reeltone.operators.recommend.neighbors import NeighborModel
from reeltone.operators.recommend.ratings import (
    TrainTestSplit,
    random_split,
    temporal_split,
)
from reeltone.operators.skew import SkewAwareLookup
from reeltone.plans.inputs import (
    fit_full_model,
    read_modelled_ratings,
    read_movies,
    read_ratings,
)
from reeltone.sources.rating_csv import extract_ratings
from reeltone.sources.report import append_report
from reeltone.sources.store import OutputStore
from reeltone.sources.tables import read_table


def evaluate_recommender(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hold out 10% of the ratings, predict each from similar movies, and return the errors.

    Appends one line per prediction to ``report``.
    """
    raw_ratings = read_table(spark, data_dir, "ratings")
    return recommender.run(
        raw_ratings, read_movies(spark, data_dir), OutputStore(spark, out_dir)
    )


def evaluate_recommender_in_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the legacy evaluation: train on all ratings and use only neighbors with lower ids.

    The training set includes the held-out ratings. Appends one line per prediction to ``report``.
    """
    raw_ratings = read_table(spark, data_dir, "ratings")
    movies = read_movies(spark, data_dir)
    return recommender.run(
        raw_ratings,
        movies,
        OutputStore(spark, out_dir),
        fit_on_all=True,
        lower_ids_only=True,
    )


def evaluate_supplied_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seal_leaks: bool = False,
) -> DataFrame:
    """Evaluate on the supplied holdout, training on stored rows that have no exact match in it.

    ``leaks`` flags rows whose user-movie pair has another rating in the training set;
    ``seal_leaks`` prevents this leakage. Writes ``visible_ratings`` and appends one line per
    prediction to ``report``.
    """
    raw_ratings = read_table(spark, data_dir, "ratings")
    movies = read_movies(spark, data_dir)
    holdout = extract_ratings(read_table(spark, data_dir, "rating_lines"))
    return supplied_holdout.run(
        raw_ratings, holdout, movies, OutputStore(spark, out_dir), seal_leaks
    )


def supplied_holdout_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy on the supplied holdout for rows with and without data leakage."""
    holdout = extract_ratings(read_table(spark, data_dir, "rating_lines"))
    split = HoldoutTableSplit.of(read_table(spark, data_dir, "ratings"), holdout)
    model = NeighborModel.fit(split.train(), read_movies(spark, data_dir))
    return accuracy_by_leakage(split.score(model))


def prediction_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append one line per held-out rating to ``report`` and return the lines written."""
    split, model = _fit_on_train_split(spark, data_dir)
    return append_report(model.score(split.held_out), OutputStore(spark, out_dir))


def predict_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the requests and score them with a model trained on all ratings.

    Writes ``predictions``.
    """
    requests = (
        read_table(spark, data_dir, "score_requests").drop("requested_at").distinct()
    )
    predictions = fit_full_model(spark, data_dir).answer(requests)
    return OutputStore(spark, out_dir).save("predictions", predictions)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the neighbors used for each requested prediction, with their ratings and weights."""
    requests = read_table(spark, data_dir, "score_requests")
    return fit_full_model(spark, data_dir).explain(requests)


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the model's accuracy and coverage on the holdout set."""
    split, model = _fit_on_train_split(spark, data_dir)
    return evaluation.overall_accuracy(model.score(split.held_out), split.n_train)


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down prediction error by genre and by user history length."""
    split, model = _fit_on_train_split(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return evaluation.accuracy_by_segment(
        model.score(split.held_out), split.train, movies
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings for each predicted star level."""
    split, model = _fit_on_train_split(spark, data_dir)
    return evaluation.calibration(model.predict(split.held_out))


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with mean baselines and a variant that falls back to the movie mean."""
    split, model = _fit_on_train_split(spark, data_dir)
    return evaluation.compare_with_means(model.score(split.held_out), split.train)


def mean_centered_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings as the movie mean plus the user's deviations on similar movies."""
    split, model = _fit_on_train_split(spark, data_dir)
    return evaluation.predict_from_deviations(model, split)


def neighborhood_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model on a 3x3 grid of minimum support and maximum neighbor count."""
    split, model = _fit_on_train_split(spark, data_dir)
    return evaluation.sweep_neighborhoods(model, split.held_out)


def cross_validate_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 10-fold cross-validation, holding out each rating exactly once."""
    return cross_validate(read_ratings(spark, data_dir), read_movies(spark, data_dir))


def temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the oldest 90% of the ratings and report monthly accuracy on the rest."""
    split = temporal_split(read_ratings(spark, data_dir))
    model = NeighborModel.fit(split.train, read_movies(spark, data_dir))
    return evaluation.accuracy_by_month(model.score(split.held_out), split.train)


def recommend_top_movies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each user's top 10 unrated movies by predicted rating.

    Writes a new version of ``recommendations``, replacing the previous run's output.
    """
    ratings = read_modelled_ratings(spark, data_dir)
    recommendations = top_lists.recommend(ratings, top_lists.build_movie_links(ratings))
    return OutputStore(spark, out_dir).save("recommendations", recommendations)


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure popularity bias in the top-10 lists: per-movie exposure, coverage and Gini index."""
    ratings = read_modelled_ratings(spark, data_dir)
    recommendations = top_lists.recommend(ratings, top_lists.build_movie_links(ratings))
    return top_lists.compute_exposure(
        recommendations, ratings, modelled_movies(read_movies(spark, data_dir))
    )


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate at 1, 5 and 10 for held-out movies that the user liked."""
    split = random_split(read_ratings(spark, data_dir))
    train = filter_to_modelled_movies(split.train, read_movies(spark, data_dir))
    liked_pairs = top_lists.get_liked_pairs(split.held_out)
    test_users = SkewAwareLookup.computed(
        liked_pairs.select("user_id").distinct(), "user_id"
    )
    test_user_history = test_users.filter(train)
    return top_lists.compute_hit_rates(
        top_lists.recommend(test_user_history, top_lists.build_movie_links(train)),
        liked_pairs,
    )


def rating_bias_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict held-out ratings from user and movie biases, without using neighbors.

    Writes ``user_biases`` and ``movie_biases``.
    """
    store = OutputStore(spark, out_dir)
    split = random_split(read_ratings(spark, data_dir))
    model = BiasModel.fit(split.train)
    store.save("user_biases", model.users.table)
    store.save("movie_biases", model.movies.table)
    return model.predict(split.held_out)


def latent_factor_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict held-out ratings with a latent factor model.

    Writes ``user_factors`` and ``movie_factors``, each including its bias terms.
    """
    store = OutputStore(spark, out_dir)
    split = random_split(read_ratings(spark, data_dir))
    model = FactorModel.fit(split.train)
    store.save("user_factors", model.biases.users.attach(model.users.table))
    store.save("movie_factors", model.biases.movies.attach(model.movies.table))
    return model.predict(split.held_out)


def _fit_on_train_split(
    spark: SparkSession, data_dir: str
) -> tuple[TrainTestSplit, NeighborModel]:
    split = random_split(read_ratings(spark, data_dir))
    return split, NeighborModel.fit(split.train, read_movies(spark, data_dir))
