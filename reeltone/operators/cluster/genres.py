"""Evaluation of clusters against human-assigned genre labels.

All metrics derive from the contingency table built by :func:`genre_counts`, which has one row per
cluster and genre. Window functions in this module run over that table, never over tracks.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltone.functions.numeric import clip, total
from reeltone.operators.ordering import top_n_per_group
from reeltone.sources.scratch import materialize, materialize_with_metrics

OTHERS_LABEL = "Others"
MIN_SLICE_SHARE = Fraction(1, 10)


def with_genre(df: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add ``genre``, which is null if the track has no genre or is missing from ``tracks``."""
    labels_df = tracks.select("track_id", F.col("genre_top").alias("genre")).dropna()
    return df.join(labels_df, "track_id", "left")


def genre_counts(labelled_df: DataFrame) -> DataFrame:
    """Count members per cluster and genre as ``n``, excluding members with a null genre."""
    with_genre_df = labelled_df.filter(F.isnotnull("genre"))
    return with_genre_df.groupBy("cluster_id", "genre").agg(F.count("*").alias("n"))


def with_histograms(summaries_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add ``genre_counts``, a map of genre to member count, to a table with one row per cluster.

    Rows of ``counts_df`` with the same cluster and genre are summed. Like the other summary
    statistics, histograms can therefore be updated across batches and merges without member rows.
    """
    totals_df = counts_df.groupBy("cluster_id", "genre").agg(F.sum("n").alias("n"))
    histogram = F.map_from_entries(F.sort_array(F.collect_list(F.struct("genre", "n"))))
    histograms_df = totals_df.groupBy("cluster_id").agg(histogram.alias("genre_counts"))
    return summaries_df.join(histograms_df, "cluster_id", "left")


def explode_histograms(summaries_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`with_histograms` back into :func:`genre_counts` rows."""
    return summaries_df.coalesce(1).select(
        "cluster_id", F.explode("genre_counts").alias("genre", "n")
    )


def with_lift(counts_df: DataFrame) -> DataFrame:
    """Add ``lift``: the genre's share of the cluster divided by its share of the collection."""
    counts_df, (n_members,) = materialize_with_metrics(counts_df, total("n"))
    overall_share = _sum_n_over("genre") / n_members
    return counts_df.withColumn(
        "lift", F.col("n") / _sum_n_over("cluster_id") / overall_share
    )


def with_slice(
    counts_df: DataFrame, min_share: Fraction = MIN_SLICE_SHARE
) -> DataFrame:
    """Add each genre's pie chart ``slice`` and that slice's share of the cluster, ``slice_pct``.

    Genres below ``min_share`` are grouped into ``Others``, along with any real genre of that name.
    """
    meets_min_share = (
        F.col("n") * min_share.denominator
        >= _sum_n_over("cluster_id") * min_share.numerator
    )
    sliced_df = counts_df.withColumn(
        "slice", F.when(meets_min_share, F.col("genre")).otherwise(OTHERS_LABEL)
    )
    slice_size = _sum_n_over("cluster_id", "slice")
    return sliced_df.withColumn(
        "slice_pct", 100 * slice_size / _sum_n_over("cluster_id")
    )


def aggregate_slices(sliced_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`with_slice` to ``n`` and ``pct`` per cluster and slice."""
    return sliced_df.groupBy("cluster_id", "slice").agg(
        F.sum("n").alias("n"), F.max("slice_pct").alias("pct")
    )


def compute_agreement_metrics(counts_df: DataFrame) -> DataFrame:
    """Return one row: ``n``, ``purity``, normalized mutual information and adjusted Rand index."""
    counts_df, (n_members,) = materialize_with_metrics(counts_df, total("n"))
    contingency_df = counts_df.withColumns(
        {
            "in_cluster": _sum_n_over("cluster_id").cast("double"),
            "in_genre": _sum_n_over("genre").cast("double"),
            "in_all": F.lit(float(n_members)),
            "place": F.row_number().over(
                Window.partitionBy("cluster_id").orderBy(F.desc("n"))
            ),
        }
    )
    n, n_cluster, n_genre, n_total = map(
        F.col, ("n", "in_cluster", "in_genre", "in_all")
    )

    def expected_log(ratio: Column) -> Column:
        return F.sum(n / n_total * F.log(ratio))

    def count_pairs(group_size: Column) -> Column:
        return F.sum(n * (group_size - 1.0)) / 2

    mutual_info = expected_log(n * n_total / (n_cluster * n_genre))
    mean_entropy = (
        expected_log(n_total / n_cluster) + expected_log(n_total / n_genre)
    ) / 2
    cluster_pairs = count_pairs(n_cluster)
    genre_pairs = count_pairs(n_genre)
    expected_index = cluster_pairs * F.try_divide(genre_pairs, count_pairs(n_total))
    max_index = (cluster_pairs + genre_pairs) / 2
    return contingency_df.agg(
        total(n).alias("n"),
        (F.sum(F.when(F.col("place") == 1, n)) / F.sum(n)).alias("purity"),
        clip(F.try_divide(mutual_info, mean_entropy), 0.0, 1.0).alias("nmi"),
        F.try_divide(count_pairs(n) - expected_index, max_index - expected_index).alias(
            "adjusted_rand"
        ),
    )


def suggest_genres(labelled_df: DataFrame) -> DataFrame:
    """For each unlabelled member, return its cluster's most common genre and that genre's share."""
    labelled_df = materialize(labelled_df.select("track_id", "cluster_id", "genre"))
    shares_df = genre_counts(labelled_df).withColumn(
        "confidence", F.col("n") / _sum_n_over("cluster_id")
    )
    top_genre_df = top_n_per_group(shares_df, ["cluster_id"], [F.desc("n"), "genre"], 1)
    return (
        labelled_df.filter(F.isnull("genre"))
        .drop("genre")
        .join(F.broadcast(top_genre_df), "cluster_id", "left")
        .select("track_id", "cluster_id", "genre", "confidence")
    )


def _sum_n_over(*keys: str) -> Column:
    return F.sum("n").over(Window.partitionBy(*keys))
