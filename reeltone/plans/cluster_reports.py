"""Queries that evaluate and describe clusters.

By default they use the initial clustering, which assigns each track to the nearest of 16 seeds.
The ``clusters`` keyword arguments select another: ``k`` sets the number of seeds, and ``members``
is the path to a stored table of ``track_id`` and ``cluster_id``, such as the ``cluster_members``
table written by a clustering run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions.numeric import zero_if_tiny
from reeltone.operators.cluster import description, genres, quality, silhouette
from reeltone.operators.cluster.assignment import (
    DEFAULT_NUM_CLUSTERS,
    OUTLIER_DISTANCE,
    assign_clusters,
    flag_outliers,
    with_distance_to_own_centre,
)
from reeltone.operators.cluster.diameter import find_farthest_pairs
from reeltone.operators.cluster.features import filter_by_subset
from reeltone.operators.cluster.incremental import IncrementalClusterer
from reeltone.operators.cluster.seeding import sample_seeds
from reeltone.operators.cluster.silhouette import LANDMARKS_PER_CLUSTER
from reeltone.operators.cluster.summaries import compute_cluster_moments
from reeltone.operators.skew import SkewAwareLookup
from reeltone.plans.inputs import read_tracks, read_vectors
from reeltone.sources.filesystem import HadoopFolder
from reeltone.sources.scratch import materialize, repartition_if_small
from reeltone.sources.store import OutputStore, VersionedTable
from reeltone.sources.tables import conform_to_schema, read_table

APPROX_DIAMETER_ACCURACY = 0.8


def cluster_growth(
    spark: SparkSession,
    data_dir: str,
    threshold: float = OUTLIER_DISTANCE,
    k: int = DEFAULT_NUM_CLUSTERS,
    members: str | None = None,
) -> DataFrame:
    """Return each cluster's size after each batch."""
    flagged = flag_outliers(_members(spark, data_dir, k, members), threshold)
    stored_ids = flagged.select("cluster_id").distinct()
    cluster_ids = (
        range(k)
        if members is None
        else [row.cluster_id for row in stored_ids.collect()]
    )
    return description.growth_by_batch(flagged, cluster_ids)


def cluster_scatter(spark: SparkSession, data_dir: str, **clusters) -> DataFrame:
    """Return the first two coordinates of every track and centroid, for a scatter plot."""
    return description.build_scatter_plot_table(_members(spark, data_dir, **clusters))


def cluster_projection(spark: SparkSession, data_dir: str, **clusters) -> DataFrame:
    """Return the scatter plot data projected onto the first two principal components."""
    members = _members(spark, data_dir, **clusters)
    projected = description.principal_components(read_vectors(spark, data_dir))
    return description.build_scatter_plot_table(
        members.withColumn("features", projected)
    )


def cluster_top_features(spark: SparkSession, data_dir: str, **clusters) -> DataFrame:
    """Return the five features in which each cluster differs most from the full dataset."""
    feature_names = read_table(spark, data_dir, "feature_names")
    return description.distinctive_features(
        _members(spark, data_dir, **clusters), feature_names
    )


def cluster_radius_density(spark: SparkSession, data_dir: str, **clusters) -> DataFrame:
    """Return each cluster's radius, farthest member and density, and the mean density."""
    return quality.radius_and_density(_members(spark, data_dir, **clusters))


def cluster_separation(spark: SparkSession, data_dir: str, **clusters) -> DataFrame:
    """Return the most overlapping neighbour of each cluster, and the Davies-Bouldin index."""
    return quality.compute_separation(_members(spark, data_dir, **clusters))


def variance_scaled_outliers(
    spark: SparkSession, data_dir: str, **clusters
) -> DataFrame:
    """Flag outlier tracks using distances standardized by their cluster's per-feature variance."""
    return quality.variance_scaled_scores(_members(spark, data_dir, **clusters))


def outlier_threshold_quantiles(
    spark: SparkSession, data_dir: str, threshold: float = OUTLIER_DISTANCE, **clusters
) -> DataFrame:
    """Estimate quantiles of the distance to the nearest centre, to choose an outlier threshold."""
    flagged = flag_outliers(_members(spark, data_dir, **clusters), threshold)
    return quality.distance_quantiles(flagged)


def cluster_diameter(spark: SparkSession, data_dir: str, **clusters) -> DataFrame:
    """Compute the exact maximum distance between two members of each cluster."""
    pairs = find_farthest_pairs(_members(spark, data_dir, **clusters))
    return pairs.select("cluster_id", "n", "diameter")


def approx_cluster_diameter(
    spark: SparkSession, data_dir: str, **clusters
) -> DataFrame:
    """Find two members of each cluster that are at least 80% of its diameter apart."""
    return find_farthest_pairs(
        _members(spark, data_dir, **clusters), APPROX_DIAMETER_ACCURACY
    )


def silhouette_scores(
    spark: SparkSession, data_dir: str, subset: str = "small", **clusters
) -> DataFrame:
    """Compute the exact silhouette score of every track in ``subset``, within that subset."""
    members = _members(spark, data_dir, **clusters)
    return silhouette.exact_silhouettes(
        filter_by_subset(members, read_tracks(spark, data_dir), subset)
    )


def approx_silhouette(
    spark: SparkSession,
    data_dir: str,
    landmarks: int = LANDMARKS_PER_CLUSTER,
    **clusters,
) -> DataFrame:
    """Estimate each cluster's mean silhouette score over the full dataset, in linear time.

    Every track is compared with about ``landmarks`` members of each cluster.
    """
    members = repartition_if_small(_members(spark, data_dir, **clusters))
    return silhouette.estimated_silhouettes(members, landmarks)


def member_labels(spark: SparkSession, data_dir: str, **clusters) -> DataFrame:
    """List the members that have a genre, for drilling down into a cluster's genre histogram."""
    labelled = _load_members_with_genre(spark, data_dir, **clusters).dropna(
        subset="genre"
    )
    return labelled.select("track_id", "cluster_id", "genre")


def cluster_genre_counts(spark: SparkSession, data_dir: str, **clusters) -> DataFrame:
    """Return each cluster's full genre histogram, with the lift of each genre."""
    return genres.with_lift(
        genres.genre_counts(_load_members_with_genre(spark, data_dir, **clusters))
    )


def cluster_genre_shares(spark: SparkSession, data_dir: str, **clusters) -> DataFrame:
    """Return each cluster's genre shares for a pie chart, grouping those under 10% as Others."""
    counts = genres.genre_counts(_load_members_with_genre(spark, data_dir, **clusters))
    return genres.aggregate_slices(genres.with_slice(counts))


def cluster_genre_agreement(
    spark: SparkSession, data_dir: str, **clusters
) -> DataFrame:
    """Score how well the clusters agree with the known genres."""
    return genres.compute_agreement_metrics(
        genres.genre_counts(_load_members_with_genre(spark, data_dir, **clusters))
    )


def fill_missing_genres(spark: SparkSession, data_dir: str, **clusters) -> DataFrame:
    """Impute each missing genre with the most frequent genre in the track's cluster."""
    return genres.suggest_genres(_load_members_with_genre(spark, data_dir, **clusters))


def fitted_cluster_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: float
) -> DataFrame:
    """Fit the one-pass clusterer and return each track with its cluster and quality metrics.

    Writes ``cluster_members`` and ``cluster_quality``. ``options`` may set ``k``, ``threshold``
    and ``iterations``.
    """
    store = OutputStore(spark, out_dir)
    _, members = IncrementalClusterer(**options).fit(read_vectors(spark, data_dir))
    members_table = store.table("cluster_members")
    members_table.write(members)
    return cluster_quality(
        spark, data_dir, store.folder.path, members=members_table.folder.path
    )


def cluster_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **clusters
) -> DataFrame:
    """Return each member with its cluster's radius, diameter, density and silhouette score.

    Works with any clustering. Writes ``cluster_quality``, with one row per cluster.
    """
    members = materialize(repartition_if_small(_members(spark, data_dir, **clusters)))
    metrics = OutputStore(spark, out_dir).save(
        "cluster_quality", quality.compute_quality_metrics(members)
    )
    distance = zero_if_tiny(F.col("distance"), quality.DISTANCE_EPSILON).alias(
        "distance"
    )
    with_distances = with_distance_to_own_centre(
        members, compute_cluster_moments(members).means()
    )
    tracks = with_distances.select("track_id", "cluster_id", distance)
    joined = SkewAwareLookup.stored(metrics, "cluster_id").attach(tracks)
    return joined.select(*tracks.columns, *metrics.drop("cluster_id").columns)


def _members(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NUM_CLUSTERS,
    members: str | None = None,
) -> DataFrame:
    """Load the vectors with ``cluster_id`` and ``distance`` to the seed or stored cluster's mean."""
    vectors = read_vectors(spark, data_dir)
    if members is None:
        return assign_clusters(vectors, sample_seeds(vectors, k).centres().nearest)
    table = VersionedTable(HadoopFolder(spark, members))
    stored_members = table.read() if table.exists() else spark.read.parquet(members)
    labels = (
        conform_to_schema(stored_members, "track_id bigint, cluster_id int")
        .dropna()
        .distinct()
    )
    joined = materialize(vectors.join(labels, "track_id"))
    return with_distance_to_own_centre(joined, compute_cluster_moments(joined).means())


def _load_members_with_genre(
    spark: SparkSession, data_dir: str, **clusters
) -> DataFrame:
    return genres.with_genre(
        _members(spark, data_dir, **clusters), read_tracks(spark, data_dir)
    )
