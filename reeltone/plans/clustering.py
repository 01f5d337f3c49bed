"""Clustering queries.

Numbers in the docstrings are the defaults. ``k`` is the number of clusters. ``threshold`` is the
distance beyond which a track is an outlier, and must be retuned if the feature scale changes.
Setting ``chunk_rows`` splits the input into chunks of that many tracks instead of using its
existing batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions.draws import SEED
from reeltone.functions.numeric import zero_if_tiny
from reeltone.jobs import exemplars as exemplar_job
from reeltone.jobs import genre_profile as genre_profile_job
from reeltone.jobs import hierarchy as hierarchy_job
from reeltone.jobs import select_k as select_k_job
from reeltone.operators.cluster import assignment, features, kmeans, merging, tuning
from reeltone.operators.cluster.absorb import ClusterStore
from reeltone.operators.cluster.assignment import (
    DEFAULT_NUM_CLUSTERS,
    OUTLIER_DISTANCE,
    assign_clusters,
)
from reeltone.operators.cluster.exemplars import EXEMPLARS_PER_CLUSTER
from reeltone.operators.cluster.features import rebatch_into_chunks
from reeltone.operators.cluster.incremental import (
    ITERATIONS,
    IncrementalClusterer,
    filter_unassigned,
)
from reeltone.operators.cluster.seeding import sample_tracks, sample_seeds
from reeltone.operators.cluster.summaries import (
    explode_by_dimension,
    summarize_clusters,
)
from reeltone.operators.cluster.three_sets import ThreeSetClusterer
from reeltone.operators.cluster.ward import NUM_LEAVES, Hierarchy
from reeltone.operators.cluster.ward_tree import WardTree
from reeltone.operators.recommend.catalog import build_genre_preference_vectors
from reeltone.plans.inputs import (
    read_movies,
    read_new_vectors,
    read_ratings,
    read_tracks,
    read_vectors,
)
from reeltone.sources.scratch import cached, materialize, repartition_if_small
from reeltone.sources.store import OutputStore

REFINEMENT_PASSES = 10
TASTE_CLUSTER_RESTARTS = 3
MEMBER_COLUMNS = ("track_id", "cluster_id", "distance")


def seed_centroids(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Deterministically sample 16 tracks from the first batch as initial centroids."""
    return sample_seeds(read_vectors(spark, data_dir), k).to_frame(spark)


def seed_exemplars(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NUM_CLUSTERS,
    size: int = EXEMPLARS_PER_CLUSTER,
) -> DataFrame:
    """Draw 16 independent, deterministic samples of ten tracks as initial exemplars."""
    return sample_tracks(read_vectors(spark, data_dir), k, size)


def centroid_distances(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Compute each track's distance to every initial centroid, to identify borderline tracks."""
    vectors = read_vectors(spark, data_dir)
    return assignment.distances_to_all_centres(
        vectors, sample_seeds(vectors, k).centres()
    )


def assign_nearest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_NUM_CLUSTERS,
    threshold: float = OUTLIER_DISTANCE,
) -> DataFrame:
    """Assign each track to its nearest initial centroid and flag outliers.

    Writes ``cluster_members``.
    """
    vectors = read_vectors(spark, data_dir)
    members = assign_clusters(vectors, sample_seeds(vectors, k).centres().nearest)
    flagged = assignment.flag_outliers(members.select(*MEMBER_COLUMNS), threshold)
    return OutputStore(spark, out_dir).save("cluster_members", flagged)


def cluster_summaries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Compute the count, sums, sums of squares and centroid of each initial cluster.

    Writes ``cluster_summaries``.
    """
    vectors = read_vectors(spark, data_dir)
    summaries = summarize_clusters(vectors, sample_seeds(vectors, k).centres().nearest)
    saved_summaries = OutputStore(spark, out_dir).save(
        "cluster_summaries", summaries.to_frame(spark)
    )
    return explode_by_dimension(saved_summaries).withColumn(
        "centroid", F.col("value_sum") / F.col("n")
    )


def refine_centroids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_NUM_CLUSTERS,
    passes: int = REFINEMENT_PASSES,
) -> DataFrame:
    """Refine the initial centroids with ten full k-means iterations, then assign every track.

    Writes ``centres``.
    """
    vectors = read_vectors(spark, data_dir)
    with cached(repartition_if_small(vectors)) as cached_vectors:
        centres = kmeans.refine_centres(
            cached_vectors, sample_seeds(cached_vectors, k).centres(), passes
        )
    OutputStore(spark, out_dir).save(
        "centres", assignment.centres_to_df(spark, centres)
    )
    members = assign_clusters(vectors, centres.nearest).select(*MEMBER_COLUMNS)
    return members.withColumn("distance", zero_if_tiny(F.col("distance"), 1e-6))


def cluster_outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_NUM_CLUSTERS,
    threshold: float = OUTLIER_DISTANCE,
) -> DataFrame:
    """Group outliers from the initial clusters into new clusters, using the best of ten k-means runs.

    Writes ``outlier_summaries``.
    """
    vectors = read_vectors(spark, data_dir)
    assignment_rule = sample_seeds(vectors, k).centres().within(threshold)
    outliers = materialize(
        filter_unassigned(vectors.select("track_id", "features"), assignment_rule)
    )
    summaries, members = kmeans.run_kmeans(outliers, "track_id", k)
    OutputStore(spark, out_dir).save("outlier_summaries", summaries.to_frame(spark))
    return members.withColumnRenamed("cluster_id", "new_cluster_id")


def merge_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Reduce 32 initial clusters to 16 by merging the closest ones, then relabel every track.

    Writes ``merged_summaries``.
    """
    vectors = read_vectors(spark, data_dir)
    assignment_rule = sample_seeds(vectors, 2 * k).centres().nearest
    summaries = summarize_clusters(vectors, assignment_rule)
    final_ids = merging.to_consecutive_ids(merging.merge_to_k(summaries, k))
    OutputStore(spark, out_dir).save(
        "merged_summaries", summaries.relabelled(final_ids).to_frame(spark)
    )
    start_cluster = F.col("cluster_id").alias("start_cluster")
    members = assign_clusters(vectors, assignment_rule).select(
        "track_id", start_cluster, "cluster_id"
    )
    return assignment.relabel(
        members, dict(zip(summaries.cluster_id, final_ids, strict=True))
    )


def incremental_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_NUM_CLUSTERS,
    threshold: float = OUTLIER_DISTANCE,
    iterations: int = ITERATIONS,
    chunk_rows: int | None = None,
) -> DataFrame:
    """Cluster track batches in a single pass and compute each track's distance to its final centroid.

    Writes ``cluster_summaries`` and ``cluster_members``.
    """
    store = OutputStore(spark, out_dir)
    vectors = rebatch_into_chunks(read_vectors(spark, data_dir), chunk_rows)
    summaries, members = IncrementalClusterer(k, threshold, iterations).fit(
        vectors, measure=True
    )
    store.save("cluster_summaries", summaries.to_frame(spark))
    return store.save("cluster_members", members)


def cluster_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ks: Sequence[int] = (8, 12, 16),
    thresholds: Sequence[int] = (1000, 1420, 2000),
    iterations: int = ITERATIONS,
    chunk_rows: int | None = None,
) -> DataFrame:
    """Report the incremental clusterer's clusters, errors and outliers for each k and threshold.

    Writes ``sweep_summaries``, which also includes each cluster's sums and sums of squares.
    """
    store = OutputStore(spark, out_dir)
    vectors = rebatch_into_chunks(read_vectors(spark, data_dir), chunk_rows)
    sweep_results = store.save(
        "sweep_summaries",
        tuning.run_parameter_sweep(vectors, ks, thresholds, iterations),
    )
    return sweep_results.drop("value_sum", "square_sum")


def cluster_stability(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NUM_CLUSTERS,
    runs: int = 10,
    passes: int = REFINEMENT_PASSES,
) -> DataFrame:
    """Measure how consistently tracks cluster together across ten seeds, to detect spurious clusters."""
    vectors = repartition_if_small(read_vectors(spark, data_dir))
    return tuning.stability(vectors, k, range(SEED, SEED + runs), passes)


def three_set_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_NUM_CLUSTERS,
    dropped: Iterable[int] = (),
) -> DataFrame:
    """Cluster in a single pass using variance-scaled distance, deferring tracks that fit no cluster.

    Returns each track's ``cluster_id`` and a ``route`` recording how it was assigned. Writes
    ``cluster_summaries`` (excluding any ``dropped`` dimensions) and ``cluster_members``.
    """
    store = OutputStore(spark, out_dir)
    vectors = read_vectors(spark, data_dir)
    summaries, members = ThreeSetClusterer(k).fit(
        features.drop_positions(vectors, dropped)
    )
    store.save("cluster_summaries", summaries.to_frame(spark))
    return store.save("cluster_members", members)


def ward_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NUM_CLUSTERS,
    leaves: int = NUM_LEAVES,
    exact: bool = False,
) -> DataFrame:
    """Standardize all tracks and group them into 16 clusters by Ward agglomerative clustering.

    Tracks are first aggregated into ``leaves`` leaf clusters; more leaves better approximate the
    exact hierarchy. Setting ``exact`` builds the exact hierarchy instead, at quadratic cost.
    """
    vectors = features.drop_positions(
        repartition_if_small(read_vectors(spark, data_dir))
    )
    with cached(features.standardize(vectors)) as standardized:
        if exact:
            members = WardTree.build(standardized).members(standardized, k)
            return materialize(members.select(*MEMBER_COLUMNS))
        members = assign_clusters(
            standardized, Hierarchy.build(standardized, k, leaves).rule(k)
        )
        return assignment.renumber_by_min_member(
            members.select(*MEMBER_COLUMNS), "track_id"
        )[0]


def ward_hierarchy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Build the exact Ward dendrogram of the standardized small subset, to plot or cut at any level.

    Writes ``ward_merges`` and, for k = 8 to 16, ``ward_cuts``. ``options`` may set ``subset``
    (null for all tracks), ``dropped`` and ``ks``.
    """
    vectors = read_vectors(spark, data_dir)
    tracks = read_tracks(spark, data_dir)
    return hierarchy_job.run(vectors, tracks, OutputStore(spark, out_dir), **options)


def user_taste_clusters(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Segment users into 16 clusters by the genres they rate."""
    genre_preferences = build_genre_preference_vectors(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )
    with cached(repartition_if_small(materialize(genre_preferences))) as vectors:
        return kmeans.run_kmeans(vectors, "user_id", k, TASTE_CLUSTER_RESTARTS)[1]


def absorb_new_tracks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_NUM_CLUSTERS,
    threshold: float = OUTLIER_DISTANCE,
) -> DataFrame:
    """Add tracks from incoming feature files to the stored clusters, or record them as outliers.

    Writes ``cluster_summaries``, ``cluster_members`` and ``cluster_outliers``. The first run
    initializes the clusters from the stored tracks.
    """
    cluster_store = ClusterStore(OutputStore(spark, out_dir))
    if not cluster_store.exists():
        vectors = read_vectors(spark, data_dir)
        cluster_store.create(vectors, sample_seeds(vectors, k).centres())
    cluster_store.absorb(read_new_vectors(spark, data_dir), threshold)
    return cluster_store.growth()


def cluster_genre_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_NUM_CLUSTERS,
    threshold: float = OUTLIER_DISTANCE,
    iterations: int = ITERATIONS,
    chunk_rows: int | None = None,
) -> DataFrame:
    """Incrementally group tracks into 16 clusters and report each cluster's genre distribution.

    Writes ``cluster_summaries``, ``cluster_members`` and ``genre_profile``.
    """
    store = OutputStore(spark, out_dir)
    vectors = rebatch_into_chunks(read_vectors(spark, data_dir), chunk_rows)
    options = {"k": k, "threshold": threshold, "iterations": iterations}
    return genre_profile_job.run(
        vectors, read_tracks(spark, data_dir), store, **options
    )


def select_k(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Score hierarchical clusterings of the small subset for k = 8 to 16 and flag the best k.

    Writes ``k_scores``. ``options`` may set ``subset``, ``dropped``, ``ks`` and ``criterion``, as
    well as ``leaves`` and ``landmarks``, which control the accuracy of the cuts and silhouette scores.
    """
    vectors = read_vectors(spark, data_dir)
    tracks = read_tracks(spark, data_dir)
    return select_k_job.run(vectors, tracks, OutputStore(spark, out_dir), **options)


def exact_select_k(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Run ``select_k`` on cuts of the exact Ward tree instead of the leaf-based approximation."""
    return select_k(spark, data_dir, out_dir, exact=True, **options)


def exemplar_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_NUM_CLUSTERS,
    size: int = EXEMPLARS_PER_CLUSTER,
    passes: int = 10,
) -> DataFrame:
    """Maintain ten exemplar tracks for each of 16 clusters over ten passes of incoming tracks.

    Writes ``exemplars`` and ``scatter``.
    """
    return exemplar_job.run(
        read_vectors(spark, data_dir), OutputStore(spark, out_dir), k, size, passes
    )
