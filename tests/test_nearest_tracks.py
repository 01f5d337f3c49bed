"""Tests for shuffle volume and tie-breaking in the nearest-neighbor track search."""

import numpy as np

from reeltone.operators.cluster.nearest_tracks import find_nearest_tracks
from reeltone.sources.scratch import materialize, create_small_dataframe
from tests.support import rows, measure_shuffle_bytes


def test_vectors_are_not_shuffled_once_per_probed_cell(spark):
    rng = np.random.default_rng(0)
    ids = np.arange(3000)
    points = rng.normal(size=(3000, 128)) + 5 * rng.normal(size=(6, 128))[ids % 6]
    vectors_df = materialize(
        create_small_dataframe(
            spark, "track_id long, features array<double>", ids, points
        )
    )
    neighbors, n_bytes = measure_shuffle_bytes(
        spark,
        lambda: find_nearest_tracks(vectors_df, probes=11, cell_size=64).toPandas(),
    )
    assert len(neighbors) == 30_000 and n_bytes < 6 * points.nbytes

    kth_distances = [
        np.sort(np.linalg.norm(points - point, axis=1))[10] for point in points[::20]
    ]
    sample = neighbors[neighbors.track_id % 20 == 0]
    assert (
        np.mean(sample.distance <= np.take(kth_distances, sample.track_id // 20) + 1e-9)
        >= 0.9
    )


def test_ties_at_last_rank_are_broken_by_lowest_id(spark):
    points = np.concatenate([np.zeros((1, 40)), np.eye(40)])
    vectors_df = create_small_dataframe(
        spark, "track_id long, features array<double>", range(41), points
    )
    neighbors_df = find_nearest_tracks(vectors_df, size=3).where("track_id = 0")
    assert rows(neighbors_df, "rank", "neighbor_id") == [(1, 1), (2, 2), (3, 3)]
