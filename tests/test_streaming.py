"""Tests for the streaming jobs: results, crash recovery and duplicate delivery."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from reeltone.plans import streams_sql
from reeltone.plans.inputs import fit_full_model, read_movies, read_vectors
from reeltone.settings import IntSetting
from reeltone.sources.scratch import create_small_dataframe
from reeltone.sources.store import VersionedTable
from reeltone.sources.tables import SCHEMAS, read_table
from reeltone.streaming.ratings import (
    ErrorMonitorStream,
    MovieMeansStream,
    PredictionStream,
)
from tests import brute_force as brute
from tests.support import assert_tables_equal, rows, run_duckdb_sql


@pytest.fixture(autouse=True)
def two_state_stores(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def run_with_mishaps(monkeypatch):
    """Return a runner that restarts a job for each input batch and injects failures.

    The job fails twice on the second batch: just before and just after writing its last table,
    both times before Spark commits the micro-batch. The first batch is also delivered twice.
    """
    original_write = VersionedTable.write

    def run(job_factory, batches, last_table):
        for batch_index, batch_df in enumerate([*batches, batches[0]]):
            batch_df.write.parquet(f"{job_factory().inbox.path}/delivery-{batch_index}")
            for fail_after_write in (False, True) if batch_index == 1 else ():
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(
                        VersionedTable,
                        "write",
                        make_failing_write(last_table, fail_after_write),
                    )
                    job_factory().catch_up()
            job_factory().catch_up()
        return job_factory()

    def make_failing_write(table_name, fail_after_write):
        def failing_write(table, *args):
            if not table.folder.path.endswith(table_name):
                return original_write(table, *args)
            if fail_after_write:
                original_write(table, *args)
            raise OSError("made-up failure")

        return failing_write

    return run


@pytest.fixture
def feature_deliveries(spark, odd_dir):
    """Return two feature DataFrames; the second spans several batches, one of them duplicated."""
    features_df = read_table(spark, odd_dir, "track_features")
    later_df = features_df.filter("batch_no > 0").union(
        features_df.filter("batch_no = 5")
    )
    return [features_df.filter("batch_no = 0"), later_df.repartition(3)]


def split_by_parity(df):
    is_even = F.xxhash64(*df.columns) % 2 == 0
    return [df.filter(is_even), df.filter(~is_even)]


def expected_drift(tracks):
    centres = tracks.seeds()
    assignments = np.full(len(tracks.ids), -1)
    result = []
    for batch in np.unique(tracks.batches):
        labels, distances = brute.nearest(tracks.vectors, centres)
        for cluster in range(16):
            is_candidate = (tracks.batches == batch) & (labels == cluster)
            is_inlier = is_candidate & (distances <= brute.OUTLIER_THRESHOLD)
            assignments[is_inlier] = cluster
            members = tracks.vectors[assignments == cluster]
            new_centre = members.mean(axis=0) if len(members) else centres[cluster]
            shift = np.linalg.norm(new_centre - centres[cluster])
            centres[cluster] = new_centre
            result.append(
                (
                    batch,
                    cluster,
                    is_inlier.sum(),
                    (is_candidate & ~is_inlier).sum(),
                    len(members),
                    shift,
                )
            )
    return result


def expected_exemplars(tracks):
    batch_masks = [tracks.batches == batch for batch in np.unique(tracks.batches)]
    exemplar_counts = brute.simulate_exemplar_counts(tracks, batch_masks, by_batch=True)
    return sorted(
        (c, tracks.ids[row], tracks.batches[row], count)
        for (c, row), count in exemplar_counts.items()
    )


def test_state_per_user_movie_pair_stays_bounded_under_repeated_ratings(spark, store):
    # The third batch is older than the second, and the last has the same timestamps as the second.
    batches = [(1.0, 0), (4.0, 2000), (5.0, 1000), (4.5, 2000)]
    records = [
        (1, 7, rating, start + n, batch_index)
        for batch_index, (rating, start) in enumerate(batches)
        for n in range(1000)
    ]
    columns = zip(*records, (2, 7, 2.0, 5, 0), strict=True)
    ratings_df = create_small_dataframe(
        spark, f"{MovieMeansStream.SCHEMA}, delivery int", *columns
    )
    job = MovieMeansStream(store)
    job.backfill(ratings_df.repartition(3), F.col("delivery"))
    movies_df = spark.createDataFrame([(7, "Seven", "Chase")], SCHEMAS["movies"])
    assert rows(job.means(movies_df)) == [(7, 2, (4.5 + 2) / 2, 2999)]
    state_table = store.table("current_ratings")
    assert [
        state_table.read(version).count() for version in state_table.versions()
    ] == [2, 1, 0, 1]


def test_movie_means_are_correct_after_crashes_and_redelivery(
    spark, odd_dir, store, run_with_mishaps
):
    batches = split_by_parity(read_table(spark, odd_dir, "ratings"))
    job = run_with_mishaps(lambda: MovieMeansStream(store), batches, "movie_totals")
    means_df = job.means(read_movies(spark, odd_dir))
    assert_tables_equal(
        means_df.toArrow(), run_duckdb_sql(streams_sql.STREAM_MOVIE_MEANS, odd_dir)
    )


def test_requests_are_scored_exactly_once_after_crashes_and_redelivery(
    spark, odd_dir, store, run_with_mishaps
):
    model = fit_full_model(spark, odd_dir)
    requests_df = read_table(spark, odd_dir, "score_requests")
    job = run_with_mishaps(
        lambda: PredictionStream(store, model), split_by_parity(requests_df), "answers"
    )
    assert_tables_equal(
        job.answers().toArrow(), run_duckdb_sql(streams_sql.STREAM_PREDICTIONS, odd_dir)
    )
    assert rows(job.rejected()) == rows(requests_df.subtract(requests_df.dropna()))


def test_daily_errors_are_correct_after_crashes_and_redelivery(
    spark, odd_dir, store, run_with_mishaps
):
    model = fit_full_model(spark, odd_dir)
    lines_df = read_table(spark, odd_dir, "rating_lines")
    job = run_with_mishaps(
        lambda: ErrorMonitorStream(store, model),
        split_by_parity(lines_df),
        "daily_errors",
    )
    assert_tables_equal(
        job.daily_errors().toArrow(),
        run_duckdb_sql(streams_sql.STREAM_ERROR_MONITOR, odd_dir),
    )
