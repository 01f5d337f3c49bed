"""Readers for the cleaned inputs shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltone.operators.cluster.features import DIMS, filter_valid_vectors
from reeltone.operators.recommend.catalog import filter_to_modelled_movies
from reeltone.operators.recommend.neighbors import NeighborModel
from reeltone.operators.recommend.ratings import current_ratings
from reeltone.sources import feature_csv
from reeltone.sources.scratch import materialize
from reeltone.sources.tables import read_table


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest rating for each (user, movie) pair."""
    return current_ratings(read_table(spark, data_dir, "ratings"))


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie catalog."""
    return read_table(spark, data_dir, "movies")


def read_modelled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest ratings used to compute similarities, materialized for reuse."""
    ratings = materialize(read_ratings(spark, data_dir).drop("rated_at"))
    return filter_to_modelled_movies(ratings, read_movies(spark, data_dir))


def read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tracks whose feature vector is complete and finite."""
    return filter_valid_vectors(read_table(spark, data_dir, "track_features"))


def read_new_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read incoming vectors for tracks not yet stored, keeping the first valid line per track."""
    lines = read_table(spark, data_dir, "feature_lines")
    incoming_vectors = feature_csv.deduplicate_vectors(
        feature_csv.extract_vectors(lines, DIMS)
    )
    existing_ids = read_table(spark, data_dir, "track_features").select("track_id")
    return incoming_vectors.join(existing_ids, "track_id", "left_anti")


def read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the track metadata."""
    return read_table(spark, data_dir, "tracks")


def fit_full_model(spark: SparkSession, data_dir: str) -> NeighborModel:
    """Fit the neighbour model on the full set of latest ratings."""
    ratings = materialize(read_ratings(spark, data_dir).drop("rated_at"))
    return NeighborModel.fit(ratings, read_movies(spark, data_dir))
