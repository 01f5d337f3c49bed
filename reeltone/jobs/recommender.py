"""Evaluate the recommender: hold out a tenth of the ratings, predict them and report the errors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from reeltone.jobs import inputs
from reeltone.operators.recommend.neighbors import NeighborModel
from reeltone.operators.recommend.ratings import current_ratings, random_split
from reeltone.sources.report import append_report
from reeltone.sources.store import OutputStore

logger = logging.getLogger(__name__)


def run(
    rating_log: DataFrame,
    movies: DataFrame,
    store: OutputStore,
    fit_on_all: bool = False,
    lower_ids_only: bool = False,
) -> DataFrame:
    """Score the held-out ratings, append to the text report and return the scored ratings.

    Both options exist to reproduce legacy results. With ``fit_on_all``, the model also trains on
    the held-out ratings, and this leakage understates its errors. With ``lower_ids_only``, only
    movies with a lower id than the target are used as neighbours.
    """
    split = random_split(current_ratings(rating_log))
    logger.info(
        "%d ratings are held out and %d are for training",
        split.n_held_out,
        split.n_train,
    )

    train_ratings = (
        split.train.unionByName(split.held_out) if fit_on_all else split.train
    )
    model = NeighborModel.fit(train_ratings, movies)
    for pair in model.preview():
        logger.info("%2d. movies %d and %d: %d common raters, similarity %.4f", *pair)

    scored = model.score(split.held_out, lower_ids_only)
    append_report(scored, store)
    return scored


def run_on_files(
    spark: SparkSession,
    catalog_file: str,
    ratings_file: str,
    out_dir: str,
    by_header: bool = False,
    **options: bool,
) -> DataFrame:
    """Run the job on CSV files and write the scored ratings to table ``predictions``.

    With ``by_header``, columns are matched by header name and extra columns are ignored.
    """
    store = OutputStore(spark, out_dir)
    if by_header:
        movies = inputs.read_catalog_by_header(store, catalog_file)
        rating_log = inputs.read_ratings_by_header(store, ratings_file).dropna()
    else:
        movies = inputs.read_catalog(store, catalog_file)
        rating_log = inputs.read_ratings(store, ratings_file)
    return store.save("predictions", run(rating_log, movies, store, **options))
