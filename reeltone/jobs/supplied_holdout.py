"""Evaluate the recommender on a supplied holdout set, training on all other ratings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from reeltone.jobs import inputs
from reeltone.operators.recommend.holdout import HoldoutTableSplit
from reeltone.operators.recommend.neighbors import NeighborModel
from reeltone.sources.report import append_report
from reeltone.sources.store import OutputStore

logger = logging.getLogger(__name__)


def run(
    rating_log: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    store: OutputStore,
    seal_leaks: bool = False,
) -> DataFrame:
    """Score the holdout rows, flagging those whose (user, movie) pair is also in the training set.

    Writes ``visible_ratings`` and appends to ``report``. With ``seal_leaks``, all ratings for a
    held-out (user, movie) pair are excluded from training to prevent leakage.
    """
    split = HoldoutTableSplit.of(rating_log, holdout, seal_leaks)
    store.save("visible_ratings", split.visible())
    logger.info(
        "%d holdout rows, %d of them stored; %d ratings stay visible",
        split.difference.n_removals,
        split.difference.n_matched,
        split.difference.n_remaining,
    )
    scored = split.score(NeighborModel.fit(split.train(), movies))
    append_report(scored, store)
    return scored


def run_on_files(
    spark: SparkSession,
    catalog_file: str,
    ratings_file: str,
    holdout_file: str,
    out_dir: str,
    holdout_format: str = "csv",
    seal_leaks: bool = False,
) -> DataFrame:
    """Run the job on CSV files, matching columns by header name, and write ``predictions``.

    The holdout may also be in any other format that Spark can read, such as ``parquet``.
    """
    store = OutputStore(spark, out_dir)
    movies = inputs.read_catalog_by_header(store, catalog_file)
    rating_log = inputs.read_ratings_by_header(store, ratings_file)
    if holdout_format == "csv":
        holdout = inputs.read_ratings_by_header(
            store, holdout_file, "rejected_holdout_cells"
        )
    else:
        holdout = spark.read.load(holdout_file, holdout_format).withColumnsRenamed(
            inputs.HEADER_TO_COLUMN
        )
    return store.save(
        "predictions", run(rating_log, holdout, movies, store, seal_leaks)
    )
