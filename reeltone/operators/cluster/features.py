"""Selection, validation and scaling of feature vectors."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.vectors import (
    apply_numpy_udf,
    is_valid_vector,
    is_finite,
    without_positions,
)
from reeltone.operators.cluster.summaries import compute_overall_moments
from reeltone.operators.ordering import with_row_index

DIMS = 208
# Positions of the two blocks of constant or near-constant features.
UNINFORMATIVE_POSITIONS = (*range(96, 108), *range(180, 192))
CHUNK_ROWS = 1000
ARRIVAL_ORDER = ["batch_no", "track_id"]


def filter_valid_vectors(df: DataFrame, dims: int = DIMS) -> DataFrame:
    """Keep rows that have exactly ``dims`` features, all finite."""
    return df.filter(is_valid_vector(F.col("features"), dims))


def drop_positions(
    vectors: DataFrame, positions: Iterable[int] = UNINFORMATIVE_POSITIONS
) -> DataFrame:
    """Remove the features at the given 0-based positions."""
    return vectors.withColumn(
        "features", without_positions(F.col("features"), positions)
    )


def filter_by_subset(vectors: DataFrame, tracks: DataFrame, subset: str) -> DataFrame:
    """Keep the vectors of tracks whose metadata matches ``subset`` exactly."""
    return vectors.join(
        tracks.filter(F.col("subset") == subset), "track_id", "left_semi"
    )


def standardize(vectors: DataFrame) -> DataFrame:
    """Z-score each feature using the population standard deviation; constant features become 0."""
    moments = compute_overall_moments(vectors)
    if not len(moments):
        return vectors
    mean, scale = moments.mean, moments.scales()
    z_scores = apply_numpy_udf(
        lambda features: (features - mean) / scale, "array<double>", "features"
    )
    return vectors.withColumn("features", z_scores)


def rebatch_into_chunks(vectors: DataFrame, chunk_rows: int | None) -> DataFrame:
    """Reassign ``batch_no`` in chunks of ``chunk_rows`` vectors by arrival order; no-op if None."""
    if chunk_rows is None:
        return vectors
    chunk_no = F.call_function("div", F.col("position"), F.lit(chunk_rows)).cast("int")
    return (
        with_row_index(vectors, ARRIVAL_ORDER)
        .withColumn("batch_no", chunk_no)
        .drop("position")
    )


def assign_chunk_numbers(
    df: DataFrame, chunk_rows: int = CHUNK_ROWS, dims: int = DIMS
) -> DataFrame:
    """Return each track's ``position`` in arrival order, ``chunk_no`` and ``is_clean`` flag.

    The vectors are dropped first so that only narrow columns are sorted.
    """
    keys_df = df.select(
        *ARRIVAL_ORDER, is_valid_vector(F.col("features"), dims).alias("is_clean")
    )
    chunk_no = F.call_function("div", F.col("position"), F.lit(chunk_rows))
    return with_row_index(keys_df, ARRIVAL_ORDER).withColumn("chunk_no", chunk_no)


def describe_chunks(chunked_df: DataFrame) -> DataFrame:
    """Return the row count, valid row count, and first and last track of each chunk.

    Expects the output of :func:`assign_chunk_numbers`.
    """
    return chunked_df.groupBy("chunk_no").agg(
        F.count("*").alias("n_rows"),
        F.count_if("is_clean").alias("n_clean"),
        F.min_by("track_id", "position").alias("first_track_id"),
        F.max_by("track_id", "position").alias("last_track_id"),
    )


def audit_coverage(
    vectors: DataFrame, tracks: DataFrame, dims: int = DIMS
) -> DataFrame:
    """Count the tracks present in either table by subset and vector validation status."""
    features = F.col("features")
    status = (
        F.when(features.isNull(), "null_vector")
        .when(F.size(features) != dims, "wrong_length")
        .when(~is_finite(features), "bad_cell")
        .otherwise("clean")
    )
    return (
        tracks.fillna({"subset": "(none)"})
        .join(vectors.select("track_id", status.alias("status")), "track_id", "full")
        .fillna({"subset": "(no metadata)", "status": "no_row"})
        .groupBy("subset", "status")
        .agg(F.count("*").alias("n_tracks"), F.count("genre_top").alias("n_with_genre"))
    )
