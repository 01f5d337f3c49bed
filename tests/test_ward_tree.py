"""Test the exact Ward tree against a reference that merges the lowest-cost pair at each step."""

import logging
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reeltone.functions.geometry import to_arrow
from reeltone.operators.cluster import ward_rounds
from reeltone.operators.cluster.ward_tree import WardTree
from reeltone.plans import clustering
from reeltone.sources.scratch import create_small_dataframe
from tests import brute_force as brute
from tests import odd_tables
from tests.support import to_pandas_sorted, measure_peak_memory, rows


def make_vectors_df(spark, ids, points):
    schema = "track_id bigint, features array<double>"
    return create_small_dataframe(
        spark, schema, ids, np.array(points, float)
    ).repartition(3)


def compute_sequential_merges(ids, points):
    """Compute reference Ward merges one at a time, caching each row's minimum cost.

    ``ids`` must be in ascending order.
    """
    means = np.array(points, float)
    sizes = np.ones(len(ids))
    merges = []

    def compute_row_costs(row):
        costs = (
            ((means - means[row]) ** 2).sum(axis=1)
            * sizes
            * sizes[row]
            / (sizes + sizes[row])
        )
        costs[costs < 1e-9] = 0
        costs[row] = costs[sizes == 0] = np.inf
        return costs

    cost_matrix = np.array([compute_row_costs(row) for row in range(len(ids))])
    min_costs = cost_matrix.min(axis=1)
    for k in range(len(ids) - 1, 0, -1):
        i = min_costs.argmin()
        j = cost_matrix[i].argmin()
        merges.append((k, ids[i], ids[j], sizes[i], sizes[j], cost_matrix[i, j]))
        is_stale = (sizes > 0) & (
            min_costs == np.minimum(cost_matrix[i], cost_matrix[j])
        )
        means[i] = np.average(means[[i, j]], axis=0, weights=sizes[[i, j]])
        sizes[i], sizes[j] = sizes[i] + sizes[j], 0
        cost_matrix[j] = cost_matrix[:, j] = np.inf
        cost_matrix[i] = cost_matrix[:, i] = compute_row_costs(i)
        min_costs[is_stale] = cost_matrix[is_stale].min(axis=1)
        min_costs = np.minimum(min_costs, cost_matrix[i])
    return merges[::-1]


def compute_exact_merges(ids, points):
    """Compute reference Ward merges in rational arithmetic, for integer points with many ties."""
    clusters = {i: [point] for i, point in zip(ids, points, strict=True)}
    merges = []

    def merge_cost(a, b):
        scaled_diff = len(b) * np.sum(a, axis=0) - len(a) * np.sum(b, axis=0)
        return Fraction(
            int(scaled_diff @ scaled_diff), len(a) * len(b) * (len(a) + len(b))
        )

    while len(clusters) > 1:
        pairs = combinations(sorted(clusters), 2)
        min_cost, i, j = min(
            (merge_cost(clusters[i], clusters[j]), i, j) for i, j in pairs
        )
        merges.append(
            (
                len(clusters) - 1,
                i,
                j,
                len(clusters[i]),
                len(clusters[j]),
                float(min_cost),
            )
        )
        clusters[i] += clusters.pop(j)
    return merges[::-1]


def cut(ids, merges, k):
    labels = np.array(ids)
    for _, left_id, right_id, *_ in reversed(merges[k - 1 :]):
        labels[labels == right_id] = left_id
    return labels


def assert_merges_equal(df, expected):
    actual = rows(df)
    assert [merge[:5] for merge in actual] == [merge[:5] for merge in expected]
    np.testing.assert_allclose(
        [m[5] for m in actual], [m[5] for m in expected], rtol=1e-9
    )


def test_large_input_matches_reference_in_few_rounds(spark, caplog):
    caplog.set_level(logging.INFO, "reeltone")
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2500, 6)) + 4 * rng.integers(3, size=(2500, 1))
    ids = np.arange(2500) * 3 - 100
    tree = WardTree.build(make_vectors_df(spark, ids, points))
    assert_merges_equal(tree.merges, compute_sequential_merges(ids, points))
    assert 1 < caplog.text.count("clusters merged into") < 10


@pytest.mark.parametrize("limits", ["spark", "tight_limits"])
def test_ties_and_duplicates_merge_in_id_order(spark, request, limits):
    request.getfixturevalue(limits)
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.integers(6, size=(60, 2)), np.ones((30, 2), int)])
    ids = rng.permutation(90) - 5
    vectors_df = make_vectors_df(spark, ids, 0.5 * points + 3)
    expected = compute_exact_merges(ids, points)
    tree = WardTree.build(vectors_df)

    assert_merges_equal(tree.merges, [(*merge[:5], merge[5] / 4) for merge in expected])
    assert tree.most_clusters == len(np.unique(points, axis=0))
    ks = [1, 7, 80, 90]
    expected_cuts = [
        (k, *pair) for k in ks for pair in zip(ids, cut(ids, expected, k), strict=True)
    ]
    assert rows(tree.cuts(vectors_df, [*ks, 91])) == sorted(expected_cuts)


def test_merges_across_block_boundaries(spark, tight_limits):
    points = np.random.default_rng(2).normal(size=(70, 40))
    tree = WardTree.build(make_vectors_df(spark, range(70), points))
    assert_merges_equal(tree.merges, compute_sequential_merges(range(70), points))


def test_vectors_within_rounding_error_count_as_duplicates(spark):
    points = [[0.0], [1e-8], [5.0], [0.0], [1e-8], [5.0], [-1e-9], [9.0]]
    tree = WardTree.build(make_vectors_df(spark, range(8), points))
    assert_merges_equal(tree.merges, compute_sequential_merges(range(8), points))
    assert tree.most_clusters == 3


def test_ward_hierarchy_writes_tree_and_cuts(spark, data_dir, store):
    tracks = brute.TrackVectors.read(data_dir)
    is_small = tracks.subsets == "small"
    ids = tracks.ids[is_small]
    z_scores = brute.standardize_informative_features(tracks.vectors[is_small])
    expected = compute_sequential_merges(ids, z_scores)

    assert_merges_equal(
        clustering.ward_hierarchy(spark, data_dir, store.folder.path), expected
    )
    assert sum(merge[5] for merge in expected) == pytest.approx(
        len(ids) * z_scores.any(axis=0).sum()
    )
    cuts = (
        to_pandas_sorted(store.table("ward_cuts").read())
        .groupby("k")
        .cluster_id.agg(list)
        .to_dict()
    )
    assert cuts == {k: cut(ids, expected, k).tolist() for k in range(8, 17)}


@pytest.mark.parametrize("n_vectors", [0, 1])
def test_fewer_than_two_vectors_produce_no_merges(spark, tmp_path, n_vectors):
    data_dir = odd_tables.write(
        tmp_path, track_features=[(7, 0, [1.0] * 208)] * n_vectors
    )
    assert rows(clustering.ward_hierarchy(spark, data_dir, subset=None)) == []
    assert (
        rows(clustering.ward_clusters(spark, data_dir, exact=True))
        == [(7, 0, 0.0)] * n_vectors
    )


def test_exact_clusters_and_sse_match_reference(spark, odd_dir):
    tracks = brute.TrackVectors.read(odd_dir)
    z_scores = brute.standardize_informative_features(tracks.vectors)
    labels = cut(tracks.ids, compute_sequential_merges(tracks.ids, z_scores), 16)
    assignments = to_pandas_sorted(clustering.ward_clusters(spark, odd_dir, exact=True))
    assert (assignments.cluster_id == np.unique(labels, return_inverse=True)[1]).all()
    np.testing.assert_allclose(
        assignments.distance,
        brute.distances_to_cluster_mean(z_scores, labels),
        atol=1e-8,
    )

    expected_sse = brute.compute_ward_errors(
        brute.standardize_informative_features(
            tracks.vectors[tracks.subsets == "small"]
        )
    )
    actual_sse = rows(
        clustering.exact_select_k(spark, odd_dir, leaves=1).groupBy("k").sum("sse")
    )
    assert actual_sse == [(k, pytest.approx(expected_sse[k])) for k in range(8, 17)]


def compute_single_block_merges(points):
    ids = np.arange(len(points))
    ones = np.ones(len(points), int)
    block = pa.table(
        {"id": ids, "n": ones, "height": 0.0 * ones, "features": to_arrow(points)}
    )
    merge_candidates = pa.table(
        {"id": ids[:0], "cost": np.zeros(0), "partner": ids[:0]}
    )
    return ward_rounds._merge_in_block(block, merge_candidates)["merges"][0].as_py()


def test_large_block_does_not_materialize_full_cost_matrix():
    points = np.random.default_rng(3).normal(size=(4000, 4))
    assert (
        measure_peak_memory(lambda: compute_single_block_merges(points))
        < 8 * len(points) ** 2 / 2
    )


def test_costs_are_rarely_recomputed_when_nearest_neighbor_is_merged(monkeypatch):
    points = np.random.default_rng(4).normal(size=(3000, 100))
    pair_counts = []
    original_cheapest = ward_rounds._cheapest

    def spy_cheapest(queries, candidates, *args):
        pair_counts.append(len(queries.id) * len(candidates.id))
        return original_cheapest(queries, candidates, *args)

    monkeypatch.setattr(ward_rounds, "_cheapest", spy_cheapest)
    costs = [merge["cost"] for merge in compute_single_block_merges(points)]
    assert len(costs) == 2999 and sum(costs) == pytest.approx(
        3000 * points.var(axis=0).sum()
    )
    assert sum(pair_counts) < 4.5 * len(points) ** 2


def test_block_is_not_copied_on_every_nearest_neighbor_search(monkeypatch):
    points = np.random.default_rng(5).normal(size=(6000, 60))
    copied_row_counts = []
    original_take = ward_rounds._Clusters.take

    def spy_take(clusters, indices):
        copied_row_counts.append(0 if isinstance(indices, slice) else len(indices))
        return original_take(clusters, indices)

    monkeypatch.setattr(ward_rounds._Clusters, "take", spy_take)
    assert len(compute_single_block_merges(points)) == 5999
    assert sum(copied_row_counts) < 50 * len(points)


@pytest.mark.parametrize("scale", [1.0, 1e30])
def test_merges_resolve_differences_below_float32_precision(scale):
    rng = np.random.default_rng(6)
    points = scale * (rng.normal(size=(300, 5)) + 1e5 * rng.integers(3, size=(300, 1)))
    actual = sorted(
        tuple(merge.values()) for merge in compute_single_block_merges(points)
    )
    expected = sorted(
        merge[1:] for merge in compute_sequential_merges(range(300), points)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-9)
