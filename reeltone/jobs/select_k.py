"""Select k by clustering a standardized subset hierarchically and scoring each dendrogram cut."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from reeltone.jobs import inputs
from reeltone.operators.cluster import features
from reeltone.operators.cluster.choose_k import K_RANGE, score_cuts
from reeltone.sources.scratch import materialize
from reeltone.sources.store import OutputStore

logger = logging.getLogger(__name__)


def run(
    vectors: DataFrame,
    tracks: DataFrame,
    store: OutputStore,
    subset: str = "small",
    dropped: Iterable[int] = features.UNINFORMATIVE_POSITIONS,
    ks: Iterable[int] = K_RANGE,
    criterion: str = "mean_density",
    **scoring_options: int,
) -> DataFrame:
    """Return per-cluster scores for every cut, write them to ``k_scores`` and log the best k.

    ``scoring_options`` (``exact``, ``leaves`` and ``landmarks``) are passed to :func:`score_cuts`.
    """
    selected = features.drop_positions(
        features.filter_by_subset(vectors, tracks, subset), dropped
    )
    standardized = features.standardize(materialize(selected))
    scores = store.save(
        "k_scores", score_cuts(standardized, ks, criterion, **scoring_options)
    )
    best = scores.filter("is_best").select("k", criterion).first()
    if best is None:
        logger.warning("subset %r has too few distinct vectors to choose k", subset)
    else:
        logger.info(
            "the best k is %d, with %s %.6g", best.k, criterion, best[criterion]
        )
    return scores


def run_on_files(
    spark: SparkSession, tracks_file: str, features_file: str, out_dir: str, **options
) -> DataFrame:
    """Run the job on CSV files, passing ``options`` to :func:`run`."""
    store = OutputStore(spark, out_dir)
    tracks = inputs.read_tracks(store, tracks_file)
    return run(inputs.read_vectors(store, features_file), tracks, store, **options)
