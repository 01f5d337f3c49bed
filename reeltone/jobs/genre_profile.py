"""Cluster audio features incrementally and report each cluster's genre distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltone.jobs import inputs
from reeltone.operators.cluster import genres
from reeltone.operators.cluster.incremental import IncrementalClusterer
from reeltone.sources.store import OutputStore


def run(
    vectors: DataFrame, tracks: DataFrame, store: OutputStore, **options: float
) -> DataFrame:
    """Return member counts by cluster and genre, with each genre's pie chart slice.

    Writes ``cluster_members``, ``cluster_summaries`` (including ``genre_counts``) and
    ``genre_profile`` (one row per slice, derived from the summaries only). Genres are joined to
    the cluster members, never to the vectors. ``options`` are passed to
    :class:`IncrementalClusterer`.
    """
    summaries, members = IncrementalClusterer(**options).fit(vectors)
    counts = genres.genre_counts(
        genres.with_genre(store.save("cluster_members", members), tracks)
    )
    model = genres.with_histograms(summaries.to_frame(store.spark), counts)
    genre_slices = genres.with_slice(
        genres.explode_histograms(store.save("cluster_summaries", model))
    )
    store.save("genre_profile", genres.aggregate_slices(genre_slices))
    return genre_slices


def run_on_files(
    spark: SparkSession,
    tracks_file: str,
    features_file: str,
    out_dir: str,
    batch_rows: int = inputs.BATCH_ROWS,
    **options: float,
) -> DataFrame:
    """Run the job on CSV files, splitting the features into batches of ``batch_rows``."""
    store = OutputStore(spark, out_dir)
    tracks = inputs.read_tracks(store, tracks_file)
    return run(
        inputs.read_vectors(store, features_file, batch_rows), tracks, store, **options
    )
