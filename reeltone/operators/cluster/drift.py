"""Per-feature distribution drift between a new batch and the stored collection.

The Kolmogorov-Smirnov (KS) distance is the maximum gap between two CDFs. Computing it with a
global sort would shuffle every feature value in the collection. Instead, sampled vectors provide
bin edges, and one pass counts the values of both datasets on and between those edges. This gives
the exact gap at each edge and an upper bound for each interval between edges. Only values in
intervals whose bound exceeds the largest edge gap are sorted. The sample affects the cost, not
the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone import settings
from reeltone.functions.geometry import to_numpy
from reeltone.functions.numeric import zero_if_tiny
from reeltone.operators.cluster.model_table import ModelTable
from reeltone.operators.cluster.seeding import sample_distinct
from reeltone.operators.cluster.summaries import compute_overall_moments
from reeltone.operators.ordering import with_running_totals
from reeltone.sources.scratch import create_small_dataframe

DRIFT_SCHEMA = "dim int, n_stored bigint, n_new bigint, ks double, shift double"
MAX_EDGES = 512


@dataclass(frozen=True)
class _Histogram(ModelTable):
    """Bin counts for all dimensions, flattened into a single row."""

    SCHEMA = "counts array<bigint>"

    counts: np.ndarray

    def combined(self) -> _Histogram:
        return _Histogram(self.counts.sum(axis=0, keepdims=True))


def compute_feature_drift(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute the exact ``ks`` distance and the mean ``shift`` for each feature index ``dim``.

    The shift is measured in standard deviations of the stored data, and is null if the stored
    feature is constant. The result is empty if either input is. Both are scanned several times.
    """
    spark = stored_df.sparkSession
    stored_stats = compute_overall_moments(stored_df)
    new_stats = compute_overall_moments(new_df)
    if not len(stored_stats) or not len(new_stats):
        return create_small_dataframe(spark, DRIFT_SCHEMA)
    ks = _compute_ks_distances(stored_df, new_df)
    shift = np.where(
        stored_stats.varies(),
        (new_stats.mean - stored_stats.mean) / stored_stats.scales(),
        None,
    )[0]
    row_counts = (np.repeat(stats.n, len(ks)) for stats in (stored_stats, new_stats))
    drift_df = create_small_dataframe(
        spark, DRIFT_SCHEMA, range(len(ks)), *row_counts, ks, shift
    )
    return drift_df.withColumns(
        {name: zero_if_tiny(F.col(name)) for name in ("ks", "shift")}
    )


def _compute_ks_distances(stored_df: DataFrame, new_df: DataFrame) -> np.ndarray:
    n_edges = min(MAX_EDGES, settings.TILE_ROWS.get(new_df.sparkSession))
    edges = np.sort(sample_distinct(new_df, n_edges).T)
    counts = np.array([_count_bins(df, edges) for df in (stored_df, new_df)])
    totals = counts.sum(axis=2, keepdims=True)
    cdf_upper = counts.cumsum(axis=2) / totals
    cdf_lower = cdf_upper - counts / totals
    max_gaps = np.abs(cdf_upper[0] - cdf_upper[1]).max(axis=1)

    # The gap can only peak inside an interval if both datasets have values in it.
    is_candidate = (
        np.maximum(*(cdf_upper - cdf_lower[::-1])) > max_gaps[:, None]
    ) & counts.all(axis=0)
    is_candidate[:, 1::2] = False
    if is_candidate.any():
        # Offsets convert running counts over all candidate bins to per-dimension cumulative counts.
        offsets = counts.cumsum(axis=2)[:, is_candidate] - counts[
            :, is_candidate
        ].cumsum(axis=1)
        for dim, gap in _max_cdf_gaps_in_bins(
            stored_df, new_df, edges, is_candidate, offsets, totals[:, 0, 0]
        ):
            max_gaps[dim] = max(max_gaps[dim], gap)
    return max_gaps


def _assign_bins(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return bin indices, one row per dimension. Odd bins are edges; even bins are intervals."""
    bins = np.empty(features.T.shape, np.int32)
    for dim, (values, dim_edges) in enumerate(zip(features.T, edges, strict=True)):
        indices = np.searchsorted(dim_edges, values)
        bins[dim] = 2 * indices + (dim_edges.take(indices, mode="clip") == values)
    return bins


def _count_bins(vectors: DataFrame, edges: np.ndarray) -> np.ndarray:
    dims, n_bins = len(edges), 2 * edges.shape[1] + 1

    def build_histogram(features: np.ndarray) -> _Histogram:
        counts = [
            np.bincount(bins, minlength=n_bins)
            for bins in _assign_bins(features, edges)
        ]
        return _Histogram(np.concatenate(counts)[None])

    histogram = _Histogram.aggregate(
        vectors.select("features"), build_histogram, _Histogram.combined, n_bins
    )
    return histogram.counts.reshape(dims, n_bins)


def _max_cdf_gaps_in_bins(
    stored_df: DataFrame,
    new_df: DataFrame,
    edges: np.ndarray,
    is_candidate: np.ndarray,
    offsets: np.ndarray,
    totals: np.ndarray,
) -> list[tuple[int, float]]:
    """Return each dimension's maximum CDF gap over the values in its candidate bins."""

    def extract_candidate_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features, is_new = map(to_numpy, batch.columns)
            bins = _assign_bins(features, edges)
            dims, rows = np.nonzero(np.take_along_axis(is_candidate, bins, axis=1))
            columns = (
                dims.astype(np.int32),
                bins[dims, rows],
                features[rows, dims],
                is_new[rows],
            )
            yield pa.record_batch(list(columns), ["dim", "slot", "value", "is_new"])

    value_counts_df = (
        stored_df.select("features", F.lit(False))
        .union(new_df.select("features", F.lit(True)))
        .mapInArrow(
            extract_candidate_values, "dim int, slot int, value double, is_new boolean"
        )
        .groupBy("dim", "slot", "value")
        .agg(F.count_if(~F.col("is_new")).alias("a"), F.count_if("is_new").alias("b"))
    )
    cumulative_df = with_running_totals(
        value_counts_df, ["dim", "value"], a=F.col("a"), b=F.col("b")
    )
    schema = "dim int, slot int, more_a bigint, more_b bigint"
    offsets_df = create_small_dataframe(
        stored_df.sparkSession, schema, *np.nonzero(is_candidate), *offsets
    )
    n_stored, n_new = totals.tolist()
    gap = F.abs(F.expr("a + more_a") / n_stored - F.expr("b + more_b") / n_new)
    joined_df = cumulative_df.join(F.broadcast(offsets_df), ["dim", "slot"])
    return joined_df.groupBy("dim").agg(F.max(gap)).collect()
