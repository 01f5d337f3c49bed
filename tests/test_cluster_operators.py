"""Test the clustering operators on small inputs with known results."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from reeltone.functions.geometry import ClusterCentres
from reeltone.operators.cluster import (
    features,
    genres,
    merging,
    quality,
    silhouette,
    tiles,
)
from reeltone.operators.cluster.assignment import assign_clusters
from reeltone.operators.cluster.batches import StagedBatches
from reeltone.operators.cluster.choose_k import score_cuts
from reeltone.operators.cluster.classifier import GenreClassifier
from reeltone.operators.cluster.diameter import find_farthest_pairs
from reeltone.operators.cluster.drift import compute_feature_drift
from reeltone.operators.cluster.exemplars import Exemplars
from reeltone.operators.cluster.incremental import ClusterState, IncrementalClusterer
from reeltone.operators.cluster.kmeans import (
    TOLERANCE,
    KMeansProblem,
    run_all_starts,
    kmeans,
)
from reeltone.operators.cluster.lineage import lineage_table
from reeltone.operators.cluster.seeding import sample_seeds
from reeltone.operators.cluster.summaries import (
    ClusterSummaries,
    compute_cluster_moments,
)
from reeltone.operators.cluster.three_sets import ThreeSetClusterer
from reeltone.operators.cluster.ward import Hierarchy
from reeltone.settings import RETIRED_IDS, IntSetting
from reeltone.sources.scratch import create_small_dataframe
from tests import brute_force as brute
from tests.support import to_pandas_sorted, rows

POINTS = [[0, 0], [0, 2], [2, 0], [2, 2], [10, 0], [10, 4], [50, 50]]
LABELS = [0, 0, 0, 0, 1, 1, 2]


def make_labeled_points_df(spark, points, labels=None, first_id=1):
    points = np.array(points, dtype=float)
    zeros = [0] * len(points)
    schema = "track_id bigint, batch_no int, cluster_id int, features array<double>"
    ids = range(first_id, first_id + len(points))
    labels = zeros if labels is None else labels
    return create_small_dataframe(
        spark, schema, ids, zeros, labels, points
    ).repartition(3)


@pytest.fixture
def members(spark):
    return make_labeled_points_df(spark, POINTS, LABELS)


@settings(deadline=None)
@given(
    arrays(int, (20, 3), elements=st.integers(-3, 3)),
    arrays(int, (6, 3), elements=st.integers(-3, 3)),
    st.sampled_from([0, 1e4, 1e9]),
)
def test_nearest_centre_breaks_ties_by_lowest_id(points, centres, offset):
    ids, distances = ClusterCentres.numbered(centres + offset).nearest(points + offset)
    expected_ids, expected_distances = brute.nearest(points, centres)
    assert ids.tolist() == expected_ids.tolist()
    assert distances.tolist() == expected_distances.tolist()


def test_radius_density_and_farthest_member(members):
    result = to_pandas_sorted(quality.radius_and_density(members), "cluster_id")
    assert result.farthest_track_id.tolist() == [1, 5, 7]
    np.testing.assert_allclose(result.radius, [2**0.5, 2, 0])
    np.testing.assert_allclose(result.density, [0.6366, 0.1592, np.nan], atol=1e-4)
    np.testing.assert_allclose(result.mean_density, 0.3979, atol=1e-4)


def test_diameters(members):
    assert rows(find_farthest_pairs(members), "cluster_id", "diameter") == [
        (0, 8**0.5),
        (1, 4),
        (2, 0),
    ]


def test_diameter_is_exact_when_double_sweep_misses_farthest_pair(spark):
    points = [[0, 10], [-7, 0], [7, 0], [0, -3], *[[0, 0]] * 30]
    assert rows(find_farthest_pairs(make_labeled_points_df(spark, points))) == [
        (0, 34, 2, 3, 14.0)
    ]


def test_bounding_balls_prune_most_tiles_of_hollow_cluster(spark, monkeypatch):
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(8040, 3))
    points = directions / np.linalg.norm(directions, axis=1, keepdims=True)
    labels = np.minimum(np.arange(8040) // 8000, 1)
    tile_counts = []

    def spy_apply_in_tiles(left, right, key, *args):
        left_blocks, right_blocks = (
            df.toPandas()[key].value_counts() / 128 for df in (left, right)
        )
        tile_counts.append((np.ceil(left_blocks) * np.ceil(right_blocks)).sum())
        return tiles.apply_in_tiles(left, right, key, *args)

    monkeypatch.setattr(
        "reeltone.operators.cluster.diameter.apply_in_tiles", spy_apply_in_tiles
    )
    monkeypatch.setattr(
        "reeltone.settings.TILE_ROWS", IntSetting("spark.reeltone.tileRows", 128)
    )
    diameters = rows(
        find_farthest_pairs(make_labeled_points_df(spark, points, labels)),
        "cluster_id",
        "diameter",
    )
    for cluster, diameter in diameters:
        cluster_points = points[labels == cluster]
        min_cosine = min(
            (chunk @ cluster_points.T).min()
            for chunk in np.array_split(cluster_points, 8)
        )
        assert diameter == pytest.approx((2 - 2 * min_cosine) ** 0.5, abs=1e-12)
    # Without bounding-ball pruning, the outer half of the points would be compared with all points.
    assert 0 < sum(tile_counts) < (4000 // 128) * (8000 // 128) / 2


def test_farthest_pair_of_identical_points_has_distinct_track_ids(spark):
    assert rows(
        find_farthest_pairs(make_labeled_points_df(spark, [[0.1]] * 3), 0.8)
    ) == [(0, 3, 1, 3, 0.0)]


def test_exact_silhouettes(members):
    result = to_pandas_sorted(silhouette.exact_silhouettes(members))
    expected = [0.7808, 0.7768, 0.7313, 0.7240, 0.5610, 0.5807, 0]
    np.testing.assert_allclose(result.silhouette, expected, atol=1e-4)
    np.testing.assert_allclose(result.mean_silhouette, 0.5935, atol=1e-4)


def test_estimated_silhouettes_handle_duplicates_and_rare_outliers(spark):
    rng = np.random.default_rng(1)
    labels = np.repeat([0, 3, 8], 1500)
    points = rng.normal(size=(4500, 6)) + labels[:, None]
    points[:1000] = points[0]
    points[1500:1503] += 500
    exact = brute.compute_silhouettes(points, labels)

    estimates = silhouette.estimated_silhouettes(
        make_labeled_points_df(spark, points, labels)
    )
    for cluster, _, estimate in rows(estimates):
        assert estimate == pytest.approx(exact[labels == cluster].mean(), abs=0.015)


def test_cut_scores_match_hierarchy_assignments(spark):
    rng = np.random.default_rng(2)
    points = (
        rng.normal(size=(2500, 5)) + 4 * rng.normal(size=(5, 5))[np.arange(2500) % 5]
    )
    vectors = make_labeled_points_df(spark, points)
    hierarchy = Hierarchy.build(vectors, 7)
    distance_matrix = brute.distances(points, points)

    scores = score_cuts(vectors, [2, 5, 7], criterion="silhouette").toPandas()
    for k, cut in scores.sort_values("cluster_id").groupby("k"):
        labels, distances = hierarchy.rule(k)(points)
        assert cut.n.tolist() == np.bincount(labels).tolist()
        np.testing.assert_allclose(cut.sse, np.bincount(labels, distances**2))
        np.testing.assert_allclose(
            cut.radius, [distances[labels == c].max() for c in range(k)]
        )
        np.testing.assert_allclose(
            cut.silhouette,
            brute.compute_silhouettes(points, labels, distance_matrix).mean(),
            atol=0.01,
        )
    assert set(scores.k[scores.is_best]) == {scores.k[scores.silhouette.idxmax()]}


def test_legacy_criterion_selects_largest_k_with_last_cluster_below_mean_density(spark):
    vectors = make_labeled_points_df(
        spark, np.random.default_rng(5).normal(size=(30, 2))
    )
    scores = score_cuts(vectors, range(2, 12), criterion="last_cluster").toPandas()
    densities = (
        scores.sort_values("cluster_id")
        .fillna({"density": np.inf})
        .groupby("k")
        .density
    )
    is_eligible = densities.apply(lambda cut: cut.to_numpy().mean() > cut.iloc[-1])
    assert set(scores.k[scores.is_best]) == {is_eligible[is_eligible].index.max()}


def test_ward_isolates_single_outlier_in_large_input(spark):
    points = np.random.default_rng(3).normal(size=(3000, 4))
    points[1234] = 1000
    labels, _ = Hierarchy.build(
        make_labeled_points_df(spark, points), 2, n_leaves=16
    ).rule(2)(points)
    assert np.flatnonzero(labels == labels[1234]).tolist() == [1234]


def test_default_and_ward_linkage_merge_different_pairs():
    n = np.array([100, 100, 1])
    centres = np.array([[0.0], [2.0], [5.0]])
    summaries = ClusterSummaries(
        np.arange(3), n, n[:, None] * centres, n[:, None] * centres**2
    )
    assert merging.merge_to_k(summaries, 2).tolist() == [0, 0, 2]
    assert merging.merge_to_k(summaries, 2, merging.ward_linkage).tolist() == [0, 1, 1]


def test_merge_breaks_ties_by_lowest_cluster_id():
    summaries = ClusterSummaries.of(
        np.array([2, 4, 7, 9]), np.array([[10.0], [0.0], [1.0], [11.0]])
    )
    assert merging.merge_to_k(summaries, 3).tolist() == [2, 4, 7, 2]


def test_single_incremental_step(members):
    clusterer = IncrementalClusterer(k=2, threshold=4, iterations=1)
    state, assign_fn = clusterer.absorb(
        ClusterState(), members, ClusterCentres.numbered([[0, 0], [10, 0]])
    )
    assigned_df = assign_clusters(members, assign_fn)
    final_state = state.finished()

    assert to_pandas_sorted(assigned_df).cluster_id.tolist() == LABELS
    assert to_pandas_sorted(final_state.resolve(assigned_df)).cluster_id.tolist() == [
        0,
        0,
        0,
        0,
        0,
        0,
        1,
    ]
    assert final_state.summaries.n.tolist() == [6, 1]
    assert final_state.summaries.value_sum.tolist() == [[24, 8], [50, 50]]
    assert final_state.summaries.square_sum.tolist() == [[208, 24], [2500, 2500]]


@pytest.mark.parametrize("k", [2, 5])
def test_seeding_uses_later_batches_only_if_first_is_too_small(members, k):
    vectors = members.withColumn("batch_no", (members.track_id / 4).cast("int"))
    assert (
        StagedBatches(vectors).seeds(k).track_id.tolist()
        == sample_seeds(vectors, k).track_id.tolist()
    )


def test_state_stays_bounded_and_resolves_all_members_over_200_batches(spark, store):
    rng = np.random.default_rng(0)
    table = lineage_table(store)
    state, resolved_ids, lineage_sizes = ClusterState(), {}, []
    for _ in range(200):
        ids = state.next_id() + np.arange(8)
        assert not resolved_ids.keys() & set(ids), "no id is given twice"
        state = state.compacted(table).adding(
            ClusterSummaries.of(ids, rng.normal(size=(8, 2)))
        )
        new_ids = merging.merge_to_k(state.summaries, 8)
        merge_map = dict(zip(state.summaries.cluster_id, new_ids, strict=True))
        resolved_ids = {
            original: merge_map[current]
            for original, current in (resolved_ids | {i: i for i in ids}).items()
        }
        state = state.merged(new_ids)
        lineage_sizes.append(len(state.lineage.recent))

    assert (
        max(lineage_sizes) <= RETIRED_IDS.default + 2 * 8 + 1
        and len(table.versions()) > 3
    )
    reloaded = ClusterState.from_frame(state.to_frame(spark))
    members = make_labeled_points_df(
        spark, np.zeros((len(resolved_ids), 1)), list(resolved_ids), first_id=0
    )
    assert rows(reloaded.resolve(members, table), "track_id", "cluster_id") == list(
        resolved_ids.items()
    )


def test_kmeans_with_fewer_distinct_vectors_than_centres(spark):
    result = kmeans(make_labeled_points_df(spark, [[1.0], [1.0], [5.0]]), k=16)
    assert sorted(result.summaries.n) == [1, 2] and result.squared_error() == 0


def test_every_kmeans_restart_converges_on_full_dataset(spark):
    points = np.random.default_rng(6).uniform(size=(3000, 2))
    (results,) = run_all_starts(
        make_labeled_points_df(spark, points), [KMeansProblem(5)]
    )
    assert len({result.squared_error() for result in results}) == 10
    for result in results:
        labels, distances = brute.nearest(points, result.centres.points)
        assert result.squared_error() == pytest.approx(
            brute.squared_error(points, labels)
        )
        assert (distances**2).sum() <= (1 + TOLERANCE) * result.squared_error()


def test_kmeans_logs_non_convergence_at_max_passes(spark, monkeypatch, caplog):
    monkeypatch.setattr("reeltone.operators.cluster.kmeans.MAX_PASSES", 1)
    result = kmeans(
        make_labeled_points_df(spark, np.random.default_rng(6).uniform(size=(500, 2))),
        k=5,
    )
    assert result.summaries.n.sum() == 500 and "have not converged" in caplog.text


def test_compact_groups_beyond_mini_cluster_limit_stay_retained(spark):
    rng = np.random.default_rng(7)
    centres = np.repeat([0, 100, 200, 5000, 9000, -7000], [40, 40, 40, 12, 10, 8])
    vectors = make_labeled_points_df(
        spark, centres[:, None] + rng.normal(size=(150, 60))
    )
    batched_df = vectors.selectExpr(
        "track_id", "int(track_id > 120) AS batch_no", "features"
    )
    _, members = ThreeSetClusterer(k=3, acceptance=2, max_mini_clusters=2).fit(
        batched_df
    )
    expected_routes = np.repeat(["accepted", "compressed", "retained"], [120, 22, 8])
    assert to_pandas_sorted(members).route.tolist() == expected_routes.tolist()


def test_cuts_approximate_exact_ward_with_far_more_vectors_than_leaves(spark):
    rng = np.random.default_rng(8)
    centres = 3 * rng.normal(size=(14, 8))
    points = centres[rng.integers(14, size=1200)] + rng.normal(size=(1200, 8))
    exact = brute.compute_ward_errors(points)
    errors = (
        score_cuts(make_labeled_points_df(spark, points), leaves=60)
        .groupBy("k")
        .sum("sse")
    )
    assert [k for k, error in rows(errors) if error <= 1.05 * exact[k]] == list(
        range(8, 17)
    )


def test_score_cuts_skips_only_k_above_distinct_vector_count(spark):
    points = np.random.default_rng(9).normal(size=(450, 3))
    cuts = score_cuts(
        make_labeled_points_df(spark, [*points, *points]),
        [16, 400, 450, 451],
        leaves=32,
    )
    assert rows(cuts.groupBy("k").count()) == [(16, 16), (400, 400), (450, 450)]


def test_classifier_supports_more_than_ten_thousand_genres(spark):
    labelled_df = spark.range(10_001).selectExpr(
        "string(id) AS genre", "array(double(id % 100), double(id div 100)) AS features"
    )
    predictions_df = GenreClassifier.fit(labelled_df).predict(labelled_df)
    assert predictions_df.where("genre = predicted_genre").count() == 10_001


def test_separation_matches_hand_computed_values(spark):
    members = make_labeled_points_df(
        spark, [[0], [2], [10], [14], [100]], [0, 0, 1, 1, 2]
    )
    overlaps = [(1 + 2) / 11, (1 + 2) / 11, (0 + 2) / 88]
    davies_bouldin = sum(overlaps) / 3
    np.testing.assert_allclose(
        rows(quality.compute_separation(members)),
        [
            (0, 2, 1, 1, overlaps[0], davies_bouldin),
            (1, 2, 2, 0, overlaps[1], davies_bouldin),
            (2, 1, 0, 1, overlaps[2], davies_bouldin),
        ],
    )


def test_variance_scaled_scores_match_hand_computed_values(spark):
    # The first dimension has mean 1 and standard deviation 3; the second is constant.
    scores_df = quality.variance_scaled_scores(
        make_labeled_points_df(spark, [[0, 7]] * 9 + [[10, 7]])
    )
    expected = [(1, 1 / 3, False)] * 9 + [(1, 3, True)]
    np.testing.assert_allclose(
        rows(scores_df, "n_dims", "score", "is_outlier"), expected
    )


def test_genre_agreement_matches_hand_computed_values(spark):
    counts = spark.createDataFrame(
        [(0, "a", 2), (1, "a", 1), (1, "b", 1), (2, "b", 2)],
        "cluster_id int, genre string, n long",
    )
    mutual_info = 2 / 3 * np.log(2)
    entropy_sum = np.log(3) + np.log(2)
    expected_index = 3 * 6 / 15
    expected = (
        6,
        5 / 6,
        2 * mutual_info / entropy_sum,
        (2 - expected_index) / ((3 + 6) / 2 - expected_index),
    )
    np.testing.assert_allclose(
        rows(genres.compute_agreement_metrics(counts)), [expected]
    )


def test_exemplars_depend_on_batch_boundaries(spark):
    zeros = np.zeros(3, dtype=int)
    initial = Exemplars(
        zeros, np.arange(3), zeros, np.array([2.0, 1, 3]), np.array([[0.0], [1], [5]])
    )
    first_batch = make_labeled_points_df(spark, [[2.5]], first_id=3)
    second_batch = make_labeled_points_df(spark, [[9]], first_id=4)

    assert sorted(initial.after(first_batch.union(second_batch)).features.ravel()) == [
        1,
        2.5,
        9,
    ]
    assert sorted(initial.after(first_batch).after(second_batch).features.ravel()) == [
        0,
        1,
        9,
    ]


def test_standardize_maps_constant_feature_to_exactly_zero(spark):
    result = to_pandas_sorted(
        features.standardize(make_labeled_points_df(spark, [[1, 0.1], [3, 0.1]] * 3))
    )
    assert np.stack(result.features).tolist() == [[-1, 0], [1, 0]] * 3


def test_cluster_moments_are_numerically_stable_with_large_offset(spark, tight_limits):
    points = 1e9 + np.random.default_rng(4).normal(scale=1e-3, size=(200, 2))
    moments = compute_cluster_moments(
        make_labeled_points_df(spark, points).repartition(11)
    )
    np.testing.assert_allclose(
        moments.scales()[0], (points - 1e9).std(axis=0), rtol=1e-4
    )


@pytest.mark.parametrize(
    ("dropped", "kept"), [([], [0, 1, 2, 3]), ([0, 3], [1, 2]), ([2, 1, 1, 9], [0, 3])]
)
def test_drop_positions(spark, dropped, kept):
    assert rows(
        features.drop_positions(make_labeled_points_df(spark, [range(4)]), dropped),
        "features",
    ) == [(kept,)]


def test_chunks_are_sized_by_row_count_regardless_of_id_gaps(spark):
    df = spark.createDataFrame(
        [(90, 0, [1.0]), (7, 1, None), (500, 1, [1.0]), (2, 2, [1.0]), (8, 0, [])],
        "track_id bigint, batch_no int, features array<double>",
    )
    chunks = features.describe_chunks(
        features.assign_chunk_numbers(df, chunk_rows=2, dims=1)
    )
    assert rows(chunks) == [(0, 2, 1, 8, 90), (1, 2, 1, 7, 500), (2, 1, 1, 2, 2)]


def test_genre_at_exactly_ten_percent_is_not_grouped_into_others(spark):
    counts = {"Rock": 18, "Pop": 6, "Jazz": 3, "Folk": 2, "Others": 1, None: 3}
    labelled_df = spark.createDataFrame(
        [(0, genre) for genre, n in counts.items() for _ in range(n)] + [(1, None)],
        "cluster_id int, genre string",
    )
    shares = genres.aggregate_slices(
        genres.with_slice(genres.genre_counts(labelled_df))
    )
    assert rows(shares, "slice", "pct") == [
        ("Jazz", 10),
        ("Others", 10),
        ("Pop", 20),
        ("Rock", 60),
    ]


def test_assignment_does_not_shuffle(spark, sample_dir, capsys):
    vectors = features.filter_valid_vectors(
        spark.read.parquet(f"{sample_dir}/track_features.parquet")
    )
    assign_fn = ClusterCentres.numbered([[0.0] * 208]).nearest
    assign_clusters(vectors.where("batch_no = 2"), assign_fn).explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "EqualTo(batch_no,2)" in plan


def test_ks_statistic_is_exact_with_coarse_bin_edges(spark, tight_limits):
    rng = np.random.default_rng(0)
    baseline = rng.normal(size=(700, 5))
    current = rng.normal(size=(300, 5))
    baseline[:, 1], current[:, 1] = baseline[:, 1].round(1), current[:, 1].round(1)
    baseline[:, 2], current[:, 2] = 0.0, -0.0
    current[:, 3:] += [0.4, 50]
    result = to_pandas_sorted(
        compute_feature_drift(
            make_labeled_points_df(spark, baseline),
            make_labeled_points_df(spark, current),
        ),
        "dim",
    )

    values = np.concatenate([baseline, current])[:, None]
    cdf_diffs = np.abs(
        (baseline <= values).mean(axis=1) - (current <= values).mean(axis=1)
    )
    np.testing.assert_allclose(result.ks, cdf_diffs.max(axis=0), atol=1e-12)
    assert result["shift"].isna().tolist() == [False, False, True, False, False]
