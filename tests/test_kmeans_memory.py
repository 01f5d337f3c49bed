"""Tests for per-task memory usage when running multiple k-means problems at once."""

import numpy as np

from reeltone.functions.geometry import ClusterCentres
from reeltone.operators.cluster import kmeans
from tests.support import measure_peak_memory


def test_assigner_does_not_copy_batch_per_problem():
    vectors = np.random.default_rng(0).normal(size=(10_000, 208))
    initializations = [
        kmeans._Initialization(i, ClusterCentres.numbered(vectors[:8]))
        for i in range(9)
    ]
    assign_clusters = kmeans._make_assigner(
        [kmeans.KMeansProblem(8)] * 9, initializations
    )
    assert measure_peak_memory(lambda: assign_clusters(vectors)) < vectors.nbytes
    assert (
        assign_clusters(vectors)[0] == initializations[0].centres.nearest(vectors)[0]
    ).all()
