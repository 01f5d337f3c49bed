"""Cluster assignment. Centres are sent to the executors, so the vectors are never shuffled."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions.geometry import ClusterCentres, AssignmentRule, row_distances
from reeltone.functions.vectors import apply_numpy_udf
from reeltone.operators.skew import ROW_OVERHEAD_BYTES, WORD_BYTES, SkewAwareLookup
from reeltone.sources.scratch import materialize, create_small_dataframe

DEFAULT_NUM_CLUSTERS = 16
# Distance over the unscaled features above which a track is an outlier.
OUTLIER_DISTANCE = 1420.0


def assign_clusters(vectors: DataFrame, rule: AssignmentRule) -> DataFrame:
    """Set ``cluster_id`` and ``distance`` using a rule such as :meth:`ClusterCentres.nearest`."""
    assignment = apply_numpy_udf(
        rule, "struct<cluster_id: int, distance: double>", "features"
    )
    return (
        vectors.withColumn("_placed", assignment)
        .withColumns(
            {name: F.col("_placed")[name] for name in ("cluster_id", "distance")}
        )
        .drop("_placed")
    )


def flag_outliers(members: DataFrame, threshold: float = OUTLIER_DISTANCE) -> DataFrame:
    """Add ``is_outlier``: whether ``distance`` is strictly above ``threshold``."""
    return members.withColumn("is_outlier", F.col("distance") > threshold)


def distances_to_all_centres(vectors: DataFrame, centres: ClusterCentres) -> DataFrame:
    """Return ``track_id``, ``cluster_id`` and ``distance`` for every (track, centre) pair."""
    distances = apply_numpy_udf(centres.distances, "array<double>", "features").alias(
        "distances"
    )
    cluster_id = F.get(F.lit(centres.ids.tolist()), "place").alias("cluster_id")
    return (
        vectors.select("track_id", distances)
        .select("track_id", F.posexplode("distances").alias("place", "distance"))
        .select("track_id", cluster_id, "distance")
    )


def with_distance_to_own_centre(
    members: DataFrame, centres: ClusterCentres
) -> DataFrame:
    """Set ``distance`` to each member's distance from the centre of its assigned cluster."""
    distance = apply_numpy_udf(
        lambda cluster_ids, features: row_distances(features, centres.of(cluster_ids)),
        "double",
        "cluster_id",
        "features",
    )
    return members.withColumn("distance", distance)


def rebase_rule_distances(
    rule: AssignmentRule, centres: ClusterCentres
) -> AssignmentRule:
    """Return a rule that assigns clusters like ``rule`` but computes distances to ``centres``."""

    def rebased_rule(vectors):
        cluster_ids, _ = rule(vectors)
        return cluster_ids, row_distances(vectors, centres.of(cluster_ids))

    return rebased_rule


def relabel(members: DataFrame, new_ids: Mapping[int, int]) -> DataFrame:
    """Remap ``cluster_id`` using ``new_ids``, which must have one entry per cluster."""
    schema = "cluster_id int, _new_id int"
    mapping_df = create_small_dataframe(
        members.sparkSession, schema, new_ids.keys(), new_ids.values()
    )
    n_bytes = len(new_ids) * (ROW_OVERHEAD_BYTES + 2 * WORD_BYTES)
    joined_df = SkewAwareLookup(mapping_df, ("cluster_id",), n_bytes).attach(members)
    return joined_df.withColumn("cluster_id", F.col("_new_id")).select(*members.columns)


def renumber_by_min_member(
    members: DataFrame, id_column: str
) -> tuple[DataFrame, dict[int, int]]:
    """Renumber clusters from 0 by minimum ``id_column``; return the members and the ID mapping."""
    members = materialize(members)
    min_id_rows = (
        members.groupBy("cluster_id").agg(F.min(id_column).alias("lowest")).collect()
    )
    sorted_rows = sorted(min_id_rows, key=lambda row: row.lowest)
    new_ids = {row.cluster_id: new_id for new_id, row in enumerate(sorted_rows)}
    return relabel(members, new_ids), new_ids


def centres_to_df(spark: SparkSession, centres: ClusterCentres) -> DataFrame:
    """Convert the centres to a DataFrame of ``cluster_id`` and ``features``."""
    return create_small_dataframe(
        spark, "cluster_id int, features array<double>", centres.ids, centres.points
    )
