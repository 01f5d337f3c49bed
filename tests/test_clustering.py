"""Test iterative and approximate clustering queries against brute-force results and invariants."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from reeltone.operators.cluster.nearest_tracks import find_nearest_tracks
from reeltone.operators.cluster.seeding import TooFewVectorsError
from reeltone.operators.cluster.summaries import ClusterSummaries
from reeltone.plans import cluster_reports, clustering, features, ratings_sql
from reeltone.plans.inputs import read_vectors
from tests import brute_force as brute
from tests import odd_tables
from tests.support import to_pandas_sorted, capture_physical_plans, rows, run_duckdb_sql


@pytest.fixture
def tracks(data_dir):
    return brute.TrackVectors.read(data_dir)


def assert_cluster_summaries_match(table, vectors, labels):
    stored = ClusterSummaries.from_frame(table.read()).combined()
    groups = [vectors[labels == label] for label in np.unique(labels)]
    assert stored.cluster_id.tolist() == list(range(len(groups)))
    assert stored.n.tolist() == [len(group) for group in groups]
    np.testing.assert_allclose(
        stored.value_sum, [group.sum(axis=0) for group in groups], atol=1e-8
    )
    np.testing.assert_allclose(
        stored.square_sum, [(group**2).sum(axis=0) for group in groups]
    )


def assert_labels_in_first_seen_order(labels):
    assert list(dict.fromkeys(labels)) == list(range(len(set(labels))))


def test_refined_centroids_match_ten_lloyd_iterations(spark, data_dir, tracks, store):
    centres = tracks.seeds()
    for _ in range(10):
        labels, _ = brute.nearest(tracks.vectors, centres)
        centres[np.unique(labels)] = brute.means(tracks.vectors, labels)
    labels, distances = brute.nearest(tracks.vectors, centres)

    result = to_pandas_sorted(
        clustering.refine_centroids(spark, data_dir, store.folder.path)
    )
    np.testing.assert_allclose(result.distance, distances, atol=1e-6)
    assert (result.cluster_id == labels).all()
    stored_centres = to_pandas_sorted(store.table("centres").read(), "cluster_id")
    np.testing.assert_allclose(np.stack(stored_centres.features), centres, atol=1e-9)


def test_merged_clusters_match_greedy_closest_pair_merging(
    spark, data_dir, tracks, store
):
    initial_labels, _ = brute.nearest(tracks.vectors, tracks.seeds(32))
    final_labels = brute.merge_closest_clusters(tracks.vectors, initial_labels, 16)

    result = to_pandas_sorted(
        clustering.merge_clusters(spark, data_dir, store.folder.path)
    )
    assert (result.start_cluster == initial_labels).all() and (
        result.cluster_id == final_labels
    ).all()
    assert_cluster_summaries_match(
        store.table("merged_summaries"), tracks.vectors, final_labels
    )


def test_exemplars_match_ten_replacement_passes(spark, data_dir, tracks, store):
    exemplar_counts = brute.simulate_exemplar_counts(
        tracks, [np.ones(len(tracks.ids), bool)] * 10, by_batch=False
    )

    result = clustering.exemplar_clusters(spark, data_dir, store.folder.path)
    expected = sorted(
        (cluster, tracks.ids[row], copies)
        for (cluster, row), copies in exemplar_counts.items()
    )
    assert rows(result, "cluster_id", "track_id", "copies") == expected
    clusters, member_indices = np.array(sorted(exemplar_counts.elements())).T
    distances = dict(
        zip(
            sorted(exemplar_counts.elements()),
            brute.distances_to_cluster_mean(tracks.vectors[member_indices], clusters),
            strict=True,
        )
    )
    assert [row[-1] for row in rows(result)] == pytest.approx(
        list(distances.values()), abs=1e-6
    )
    kind_counts = rows(store.table("scatter").read().groupBy("kind").count())
    assert kind_counts == [("centroid", 16), ("point", len(tracks.ids))]


def test_outlier_clusters_are_no_worse_than_random_centres(
    spark, data_dir, tracks, store
):
    is_outlier = (
        brute.nearest(tracks.vectors, tracks.seeds())[1] > brute.OUTLIER_THRESHOLD
    )
    ids = tracks.ids[is_outlier]
    vectors = tracks.vectors[is_outlier]
    random_centres = vectors[
        np.argsort([brute.draw(track_id) for track_id in ids])[:16]
    ]

    result = to_pandas_sorted(
        clustering.cluster_outliers(spark, data_dir, store.folder.path)
    )
    labels = result.new_cluster_id.to_numpy()
    assert result.track_id.tolist() == ids.tolist()
    assert_labels_in_first_seen_order(labels)
    np.testing.assert_allclose(
        result.distance, brute.distances_to_cluster_mean(vectors, labels), atol=1e-6
    )
    assert brute.nearest_centroid_agreement(vectors, labels) >= 0.95
    random_error = brute.squared_error(
        vectors, brute.nearest(vectors, random_centres)[0]
    )
    assert brute.squared_error(vectors, labels) <= random_error
    assert_cluster_summaries_match(store.table("outlier_summaries"), vectors, labels)


def test_incremental_clusters_count_every_vector_once(spark, data_dir, tracks, store):
    result = to_pandas_sorted(
        clustering.incremental_clusters(spark, data_dir, store.folder.path)
    )
    labels = result.cluster_id.to_numpy()

    assert result.track_id.tolist() == tracks.ids.tolist()
    assert (result.batch_no == tracks.batches).all() and labels.max() < 16
    np.testing.assert_allclose(
        result.distance,
        brute.distances_to_cluster_mean(tracks.vectors, labels),
        atol=1e-6,
    )
    seed_distances = brute.nearest(tracks.vectors, tracks.seeds())[1]
    assert (
        brute.squared_error(tracks.vectors, labels) <= 1.6 * (seed_distances**2).sum()
    )
    assert brute.nearest_centroid_agreement(tracks.vectors, labels) >= 0.75
    assert_cluster_summaries_match(
        store.table("cluster_summaries"), tracks.vectors, labels
    )


def test_genre_profile_matches_stored_members(spark, data_dir, tracks, store):
    profile = clustering.cluster_genre_profile(
        spark, data_dir, store.folder.path
    ).toPandas()
    labels = to_pandas_sorted(store.table("cluster_members").read()).cluster_id

    def count_cluster_genres(clusters):
        return Counter(
            pair
            for pair in zip(clusters, tracks.genres, strict=True)
            if pair[1] is not None
        )

    def sum_majority_counts(counts):
        return sum(
            max(n for (c, _), n in counts.items() if c == cluster)
            for cluster in {c for c, _ in counts}
        )

    assert profile.set_index(
        ["cluster_id", "genre"]
    ).n.to_dict() == count_cluster_genres(labels)
    cluster_sizes = profile.groupby("cluster_id").n.transform("sum")
    assert (
        profile.slice == profile.genre.where(10 * profile.n >= cluster_sizes, "Others")
    ).all()
    slice_sizes = profile.groupby(["cluster_id", "slice"]).n.transform("sum")
    np.testing.assert_allclose(profile.slice_pct, 100 * slice_sizes / cluster_sizes)
    baseline_counts = count_cluster_genres(
        brute.nearest(tracks.vectors, tracks.seeds())[0]
    )
    assert sum_majority_counts(
        count_cluster_genres(labels)
    ) >= 0.55 * sum_majority_counts(baseline_counts)
    n_slices = profile.groupby(["cluster_id", "slice"]).ngroups
    assert store.table("genre_profile").read().count() == n_slices


def test_three_set_clusters_retain_only_outliers(spark, data_dir, tracks, store):
    result = to_pandas_sorted(
        clustering.three_set_clusters(spark, data_dir, store.folder.path)
    )
    labels = result.cluster_id.to_numpy()

    assert result.track_id.tolist() == tracks.ids.tolist() and labels.max() < 16
    assert set(result.route) == {"accepted", "compressed", "retained"}
    distances = brute.distances_to_cluster_mean(tracks.vectors, labels)
    is_retained = result.route == "retained"
    assert is_retained.mean() < 0.1
    assert distances[is_retained].mean() > 1.5 * distances[~is_retained].mean()
    seed_labels, _ = brute.nearest(tracks.vectors, tracks.seeds())
    assert (distances**2).sum() < brute.squared_error(tracks.vectors, seed_labels)
    assert_cluster_summaries_match(
        store.table("cluster_summaries"), tracks.vectors, labels
    )


@pytest.mark.parametrize(
    "query", [clustering.incremental_clusters, clustering.three_set_clusters]
)
def test_source_is_scanned_once_regardless_of_batch_count(spark, tmp_path, query):
    noise = np.random.default_rng(0).normal(size=(240, 208))
    interleaved_rows = [
        (n, n % 6 - 2, (noise[n] + 9 * (n // 6 % 2)).tolist()) for n in range(240)
    ]
    data_dir = odd_tables.write(tmp_path, track_features=interleaved_rows)
    with capture_physical_plans(spark) as plans:
        members = query(spark, data_dir, k=2)
    assert sum("track_features.parquet" in plan for plan in plans) == 1
    assert 1 <= plans[-1].partition("Initial Plan")[0].count("Scan parquet") <= 2
    assert rows(members, "track_id", "batch_no") == [
        row[:2] for row in interleaved_rows
    ]


def test_genre_profile_avoids_vector_shuffle_and_scans_batch_once_per_iteration(
    spark, sample_dir
):
    with capture_physical_plans(spark) as plans:
        clustering.cluster_genre_profile(spark, sample_dir).collect()
    assert not re.findall(r"\) Exchange\nInput .*features", "".join(plans))
    batch_scan_plans = [
        plan for plan in plans if "batch_no=1" in plan and "sort_out" not in plan
    ]
    assert len(batch_scan_plans) == 2, "the third iteration is the cached last round"
    assert "Exchange" not in plans[-1] and "cluster_members" not in plans[-1]


def test_each_parameter_sweep_run_covers_all_vectors(spark, sample_dir, store):
    tracks = brute.TrackVectors.read(sample_dir)
    result = clustering.cluster_parameter_sweep(
        spark, sample_dir, store.folder.path
    ).toPandas()
    runs = dict(list(result.groupby(["k", "threshold"])))
    assert list(runs) == [
        (k, threshold) for k in (8, 12, 16) for threshold in (1000, 1420, 2000)
    ]
    for (k, _), run in runs.items():
        centroids = np.stack(run.centroid)
        assert sorted(run.cluster_id) == list(range(k)) and run.n.sum() == len(
            tracks.ids
        )
        np.testing.assert_allclose(run.n @ centroids, tracks.vectors.sum(axis=0))
        squared_norm_sums = run.sse + run.n * (centroids**2).sum(axis=1)
        assert squared_norm_sums.sum() == pytest.approx((tracks.vectors**2).sum())
        assert set(map(len, run.batch_outliers)) == {len(set(tracks.batches))}
    for k, min_sse in (
        result.groupby(["k", "threshold"]).sse.sum().groupby("k").min().items()
    ):
        assert min_sse <= (brute.nearest(tracks.vectors, tracks.seeds(k))[1] ** 2).sum()
    assert {"value_sum", "square_sum"} < set(
        store.table("sweep_summaries").read().columns
    )


def test_chunked_parameter_sweep_counts_outliers_per_run(spark, odd_dir):
    tracks = brute.TrackVectors.read(odd_dir)
    first_chunk = np.lexsort([tracks.ids, tracks.batches])[:250]
    seeds = tracks.vectors[
        sorted(first_chunk, key=lambda row: brute.draw(tracks.ids[row]))
    ]
    options = {
        "ks": [3, 5],
        "thresholds": [900, 10**9],
        "iterations": 1,
        "chunk_rows": 250,
    }
    result = clustering.cluster_parameter_sweep(spark, odd_dir, **options)
    for k, threshold, outlier_counts in rows(
        result, "k", "threshold", "batch_outliers"
    ):
        distances = brute.nearest(tracks.vectors[first_chunk], seeds[:k])[1]
        assert (
            len(outlier_counts) == 2
            and outlier_counts[0] == (distances > threshold).sum()
        )


def test_stability_matches_pairwise_jaccard_reference(spark, data_dir, tracks):
    runs = []
    for seed in range(42, 52):
        hashes = [
            hashlib.md5(f"{seed}:{track_id}".encode()).hexdigest()
            for track_id in tracks.ids
        ]
        centres = tracks.vectors[np.lexsort([hashes, tracks.batches])[:16]]
        for _ in range(10):
            labels, _ = brute.nearest(tracks.vectors, centres)
            centres[np.unique(labels)] = brute.means(tracks.vectors, labels)
        runs.append(brute.nearest(tracks.vectors, centres)[0])
    base_mask, *other_masks = (labels[:, None] == labels for labels in runs)
    expected = np.mean(
        [(base_mask & mask).sum(1) / (base_mask | mask).sum(1) for mask in other_masks],
        0,
    )

    result = to_pandas_sorted(clustering.cluster_stability(spark, data_dir))
    assert (result.cluster_id == runs[0]).all()
    np.testing.assert_allclose(result.stability, expected)
    cluster_means = result.groupby("cluster_id").stability.transform("mean")
    np.testing.assert_allclose(result.mean_stability, cluster_means)


def test_quality_metrics_match_stored_members(spark, data_dir, tracks, store):
    result = to_pandas_sorted(
        cluster_reports.fitted_cluster_quality(spark, data_dir, store.folder.path)
    )
    members_table = store.table("cluster_members")
    labels = to_pandas_sorted(members_table.read()).cluster_id.to_numpy()
    distance_matrix = brute.distances(tracks.vectors, tracks.vectors)
    scores = brute.compute_silhouettes(tracks.vectors, labels, distance_matrix)
    distances = brute.distances_to_cluster_mean(tracks.vectors, labels)

    assert (result.cluster_id == labels).all()
    np.testing.assert_allclose(result.distance, distances, atol=1e-6)
    cluster_metrics = rows(store.table("cluster_quality").read())
    assert len(cluster_metrics) == len(
        result.drop(columns=["track_id", "distance"]).drop_duplicates()
    )
    for cluster, n, radius, diameter, density, silhouette in cluster_metrics:
        in_cluster = labels == cluster
        expected = (
            in_cluster.sum(),
            distances[in_cluster].max(),
            distance_matrix[in_cluster][:, in_cluster].max(),
        )
        assert (n, radius, diameter) == pytest.approx(expected, abs=1e-6)
        assert density == (pytest.approx(n / np.pi / radius**2) if diameter else None)
        assert silhouette == pytest.approx(scores[in_cluster].mean(), abs=0.03)
    growth = cluster_reports.cluster_growth(
        spark, data_dir, members=members_table.folder.path
    )
    assert rows(growth.groupBy("cluster_id").sum("n_new")) == [
        row[:2] for row in cluster_metrics
    ]


def test_absorb_new_tracks_is_idempotent(spark, odd_dir, store):
    first_result = rows(clustering.absorb_new_tracks(spark, odd_dir, store.folder.path))
    assert sum(n_added for _, _, n_added, _, _ in first_result) > 0
    assert (
        rows(clustering.absorb_new_tracks(spark, odd_dir, store.folder.path))
        == first_result
    )
    assert store.table("cluster_summaries").versions() == [0, 1]


def test_ward_clusters_approximate_exact_ward(spark, data_dir, tracks):
    z_scores = brute.standardize_informative_features(tracks.vectors)

    result = to_pandas_sorted(clustering.ward_clusters(spark, data_dir))
    labels = result.cluster_id.to_numpy()
    assert len(set(labels)) == 16
    assert_labels_in_first_seen_order(labels)
    np.testing.assert_allclose(
        result.distance, brute.distances_to_cluster_mean(z_scores, labels), atol=1e-8
    )
    assert (
        brute.squared_error(z_scores, labels)
        <= 1.05 * brute.compute_ward_errors(z_scores)[16]
    )


def test_every_cut_approximates_exact_ward(spark, data_dir, tracks):
    z_scores = brute.standardize_informative_features(
        tracks.vectors[tracks.subsets == "small"]
    )
    exact = brute.compute_ward_errors(z_scores)

    result = clustering.select_k(spark, data_dir).toPandas()
    cuts = dict(list(result.groupby("k")))
    assert list(cuts) == list(range(8, 17))
    for k, cut in cuts.items():
        assert sorted(cut.cluster_id) == list(range(k)) and cut.n.sum() == len(z_scores)
        assert cut.sse.sum() <= 1.05 * exact[k]
        density = cut.n / (np.pi * cut.radius.where(cut.radius > 0) ** 2)
        np.testing.assert_allclose(cut.density, density)
        np.testing.assert_allclose(cut.mean_density, density.mean())
        if k > 8:
            finer, coarser = (
                Counter(cuts[i].sse.round(6) + cuts[i].n) for i in (k, k - 1)
            )
            assert (finer - coarser).total() == 2, "exactly two clusters merge"
    assert set(result.k[result.is_best]) == {
        result.groupby("k").mean_density.max().idxmax()
    }


@pytest.mark.parametrize("n_distinct", [0, 1, 10])
def test_hierarchy_cluster_count_is_capped_at_distinct_vector_count(
    spark, tmp_path, n_distinct
):
    duplicate_rows = [
        (i, 0, [float(i % n_distinct) ** 2] * 208) for i in range(3 * n_distinct)
    ]
    metadata = [
        (track_id, "small", None, None, None) for track_id, _, _ in duplicate_rows
    ]
    data_dir = odd_tables.write(
        tmp_path, track_features=duplicate_rows, tracks=metadata
    )

    members = to_pandas_sorted(clustering.ward_clusters(spark, data_dir))
    assert members.cluster_id.tolist() == list(range(n_distinct)) * 3
    cuts = clustering.select_k(spark, data_dir).toPandas()
    assert set(cuts.k) == set(range(8, n_distinct + 1))
    assert cuts.density[cuts.k == n_distinct].isna().all()
    assert not cuts.is_best[cuts.k == n_distinct].any()


def test_projection_matches_svd(spark, data_dir, tracks):
    non_constant = tracks.vectors[:, np.ptp(tracks.vectors, axis=0) > 0]
    z_scores = (non_constant - non_constant.mean(axis=0)) / non_constant.std(axis=0)
    components = np.linalg.svd(z_scores, full_matrices=False).Vh[:2]
    components *= [[np.sign(max(component, key=abs))] for component in components]

    points = to_pandas_sorted(
        cluster_reports.cluster_projection(spark, data_dir).where("kind = 'point'"),
        "id",
    )
    np.testing.assert_allclose(points[["x", "y"]], z_scores @ components.T, atol=1e-8)
    assert (points.cluster_id == brute.nearest(tracks.vectors, tracks.seeds())[0]).all()


def test_approx_silhouette_is_close_to_exact(spark, data_dir, tracks):
    labels, _ = brute.nearest(tracks.vectors, tracks.seeds())
    exact = brute.compute_silhouettes(tracks.vectors, labels)

    result = rows(cluster_reports.approx_silhouette(spark, data_dir))
    assert [(cluster, n) for cluster, n, _ in result] == sorted(Counter(labels).items())
    for cluster, _, estimate in result:
        assert estimate == pytest.approx(exact[labels == cluster].mean(), abs=0.03)


def test_approx_diameter_is_a_pairwise_distance_close_to_maximum(
    spark, data_dir, tracks
):
    labels, _ = brute.nearest(tracks.vectors, tracks.seeds())

    result = rows(cluster_reports.approx_cluster_diameter(spark, data_dir))
    assert [row[:2] for row in result] == sorted(Counter(labels).items())
    for cluster, n, track_a, track_b, diameter in result:
        ids = tracks.ids[labels == cluster].tolist()
        members = tracks.vectors[labels == cluster]
        distance_matrix = brute.distances(members, members)
        assert track_a < track_b or n == 1
        assert diameter == pytest.approx(
            distance_matrix[ids.index(track_a), ids.index(track_b)]
        )
        assert diameter >= 0.8 * distance_matrix.max()


def test_distance_quantile_rank_error_is_within_half_a_percent(spark, data_dir, tracks):
    labels, distances = brute.nearest(tracks.vectors, tracks.seeds())

    result = rows(cluster_reports.outlier_threshold_quantiles(spark, data_dir))
    assert [row[0] for row in result] == [-1, *np.unique(labels)]
    for cluster, n, n_outliers, *estimates in result:
        sorted_distances = np.sort(
            distances if cluster == -1 else distances[labels == cluster]
        )
        assert (n, n_outliers) == (
            len(sorted_distances),
            (sorted_distances > brute.OUTLIER_THRESHOLD).sum(),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = np.clip(
                [np.floor((quantile - 0.005) * n), np.ceil((quantile + 0.005) * n)],
                1,
                n,
            )
            low, high = sorted_distances[ranks.astype(int) - 1]
            assert low - 1e-6 <= estimate <= high + 1e-6


def assert_neighbour_recall(result, tracks, k=10):
    distance_matrix = brute.distances(tracks.vectors, tracks.vectors)
    np.fill_diagonal(distance_matrix, np.inf)
    neighbours = result.toPandas().sort_values(["track_id", "distance", "neighbor_id"])
    assert neighbours.track_id.tolist() == np.repeat(tracks.ids, k).tolist()
    assert neighbours["rank"].tolist() == list(range(1, k + 1)) * len(tracks.ids)
    assert not neighbours.duplicated(["track_id", "neighbor_id"]).any()
    track_idx, neighbour_idx = np.searchsorted(
        tracks.ids, [neighbours.track_id, neighbours.neighbor_id]
    )
    np.testing.assert_allclose(
        neighbours.distance, distance_matrix[track_idx, neighbour_idx]
    )
    assert (
        np.mean(
            distance_matrix[track_idx, neighbour_idx]
            <= np.sort(distance_matrix)[track_idx, k - 1]
        )
        >= 0.8
    )


def test_similar_tracks_meet_recall_threshold(spark, data_dir, tracks):
    assert_neighbour_recall(features.similar_tracks(spark, data_dir), tracks)


def test_similar_tracks_meet_recall_threshold_with_multiple_pivot_levels(
    spark, odd_dir, tight_limits
):
    result = find_nearest_tracks(read_vectors(spark, odd_dir), cell_size=8)
    assert_neighbour_recall(result, brute.TrackVectors.read(odd_dir))


def test_similar_tracks_returns_all_neighbours_when_fewer_than_ten(spark, tmp_path):
    feature_rows = [
        (track_id, 0, [float(track_id // 2)] * 208) for track_id in range(5)
    ]
    data_dir = odd_tables.write(tmp_path, track_features=feature_rows)
    assert_neighbour_recall(
        features.similar_tracks(spark, data_dir), brute.TrackVectors.read(data_dir), 4
    )


def test_classifier_beats_majority_class_baseline(spark, sample_dir, store):
    tracks = brute.TrackVectors.read(sample_dir)
    is_holdout = np.array(
        [brute.draw(track_id) < "1999999a" for track_id in tracks.ids]
    )
    is_train = np.not_equal(tracks.genres, None) & ~is_holdout
    ((majority_genre, _),) = Counter(tracks.genres[is_train]).most_common(1)

    result = to_pandas_sorted(
        features.genre_classifier(spark, sample_dir, store.folder.path)
    )
    assert result.track_id.tolist() == tracks.ids[~is_train].tolist()
    assert set(result.predicted_genre) <= set(tracks.genres[is_train])
    test_set = result.dropna()
    accuracy = (test_set.predicted_genre == test_set.genre).mean()
    assert accuracy > (test_set.genre == majority_genre).mean() + 0.2
    assert store.table("genre_classifier").read().count() == len(
        set(tracks.genres[is_train])
    )


def test_classifier_without_labels_predicts_null(spark, tmp_path):
    result = features.genre_classifier(spark, odd_tables.write(tmp_path, tracks=[]))
    assert set(rows(result, "genre", "predicted_genre")) == {(None, None)}


def test_user_taste_clusters_have_lower_sse_than_random_centres(spark, data_dir):
    ratings = run_duckdb_sql(ratings_sql.RATINGS_WITH_CATALOG, data_dir).to_pandas()
    counts = ratings.groupby("user_id").movie_id.nunique()
    genre_counts = ratings.groupby(["user_id", "genre"]).size().unstack(fill_value=0)
    vectors = genre_counts.div(counts, axis=0).to_numpy()
    random_centres = vectors[
        np.argsort([brute.draw(user) for user in counts.index])[:16]
    ]

    result = to_pandas_sorted(
        clustering.user_taste_clusters(spark, data_dir), "user_id"
    )
    labels = result.cluster_id.to_numpy()
    assert dict(zip(result.user_id, result.n_ratings, strict=True)) == counts.to_dict()
    assert_labels_in_first_seen_order(labels)
    np.testing.assert_allclose(
        result.distance, brute.distances_to_cluster_mean(vectors, labels), atol=1e-9
    )
    assert brute.nearest_centroid_agreement(vectors, labels) >= 0.95
    random_error = brute.squared_error(
        vectors, brute.nearest(vectors, random_centres)[0]
    )
    assert brute.squared_error(vectors, labels) < random_error


def test_returns_empty_result_without_outliers_or_users_to_cluster(spark, tmp_path):
    inlier_rows = [(track_id, 0, [float(track_id)] * 208) for track_id in range(20)]
    data_dir = odd_tables.write(tmp_path, movies=[], track_features=inlier_rows)
    assert clustering.cluster_outliers(spark, data_dir).isEmpty()
    assert clustering.user_taste_clusters(spark, data_dir).isEmpty()


@pytest.mark.parametrize(
    ("query", "needed"),
    [
        (clustering.seed_centroids, 16),
        (clustering.incremental_clusters, 16),
        (clustering.seed_exemplars, 10),
        (clustering.exemplar_clusters, 10),
    ],
)
def test_too_few_vectors_raises_descriptive_error(spark, tmp_path, query, needed):
    feature_rows = [(track_id, 0, [1.0] * 208) for track_id in range(9)] + [
        (9, 0, None)
    ]
    with pytest.raises(TooFewVectorsError, match=f"at least {needed} .* only 9"):
        query(spark, odd_tables.write(tmp_path, track_features=feature_rows))
