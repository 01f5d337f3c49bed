"""Queries for audio feature validation, preprocessing, similarity search and classification."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions.draws import is_sampled
from reeltone.operators.cluster import drift, features
from reeltone.operators.cluster.classifier import GenreClassifier
from reeltone.operators.cluster.genres import with_genre
from reeltone.operators.cluster.nearest_tracks import find_nearest_tracks
from reeltone.operators.cluster.screening import screen_features
from reeltone.plans.inputs import read_new_vectors, read_tracks, read_vectors
from reeltone.sources.scratch import materialize, repartition_if_small
from reeltone.sources.store import OutputStore
from reeltone.sources.tables import read_table

logger = logging.getLogger(__name__)

TEST_FRACTION = 0.1


def track_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks and genre labels per subset by feature status (valid, or the failure reason)."""
    track_features = read_table(spark, data_dir, "track_features")
    return features.audit_coverage(track_features, read_tracks(spark, data_dir))


def feature_chunks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the feature rows into chunks of 1,000 in arrival order and summarize each chunk.

    Writes ``chunked_vectors``: the valid rows with their ``chunk_no``.
    """
    numbered_rows = features.assign_chunk_numbers(
        read_table(spark, data_dir, "track_features")
    )
    chunk_numbers = numbered_rows.select("track_id", "chunk_no")
    chunked_vectors = read_vectors(spark, data_dir).join(chunk_numbers, "track_id")
    OutputStore(spark, out_dir).save("chunked_vectors", chunked_vectors)
    return features.describe_chunks(numbered_rows)


def subset_features(
    spark: SparkSession,
    data_dir: str,
    subset: str = "small",
    dropped: Iterable[int] = features.UNINFORMATIVE_POSITIONS,
) -> DataFrame:
    """Return the vectors of one metadata subset, excluding the dimensions in ``dropped``."""
    subset_vectors = features.filter_by_subset(
        read_vectors(spark, data_dir), read_tracks(spark, data_dir), subset
    )
    return features.drop_positions(subset_vectors, dropped).select(
        "track_id", "features"
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale every feature to mean 0 and variance 1 over all tracks."""
    return features.standardize(
        read_vectors(spark, data_dir).select("track_id", "features")
    )


def feature_screening(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Identify features that are near-constant, redundant or uninformative about genre.

    Writes ``flat_positions``: a single row listing the near-constant dimensions, which can be
    passed as ``dropped``.
    """
    vectors = repartition_if_small(read_vectors(spark, data_dir))
    labelled = with_genre(vectors, read_tracks(spark, data_dir))
    feature_stats = materialize(screen_features(vectors, labelled))
    near_constant_dims = feature_stats.filter("is_flat").agg(
        F.sort_array(F.collect_list("dim")).alias("dropped")
    )
    OutputStore(spark, out_dir).save("flat_positions", near_constant_dims)
    return feature_stats


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature distribution drift between incoming feature files and stored vectors."""
    new_vectors = materialize(read_new_vectors(spark, data_dir).select("features"))
    return drift.compute_feature_drift(read_vectors(spark, data_dir), new_vectors)


def similar_tracks(
    spark: SparkSession, data_dir: str, size: int = 10, probes: int | None = None
) -> DataFrame:
    """Find the ten approximate nearest neighbours of each track.

    Each search scans ``probes`` index cells of about a thousand tracks; more probes improve recall.
    """
    return find_nearest_tracks(read_vectors(spark, data_dir), size, probes)


def genre_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a genre classifier and predict genres for a 10% holdout set and all unlabelled tracks.

    Writes ``genre_classifier`` and logs the holdout accuracy.
    """
    labelled = with_genre(read_vectors(spark, data_dir), read_tracks(spark, data_dir))
    is_train = F.isnotnull("genre") & ~is_sampled(TEST_FRACTION, "track_id")
    model = GenreClassifier.fit(labelled.filter(is_train))
    OutputStore(spark, out_dir).save("genre_classifier", model.to_frame(spark))

    predictions = model.predict(labelled.filter(~is_train))
    predictions = materialize(
        predictions.select("track_id", "genre", "predicted_genre")
    )
    is_correct = (F.col("genre") == F.col("predicted_genre")).cast("int")
    ((n_test, accuracy),) = predictions.agg(
        F.count("genre"), F.avg(is_correct)
    ).collect()
    logger.info("accuracy on %d hidden labels: %s", n_test, accuracy)
    return predictions
