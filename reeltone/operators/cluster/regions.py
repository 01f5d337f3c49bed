"""Group cells that are probed by the same tracks into regions to reduce shuffle volume.

Regions only determine where a cell is searched. Search results are the same for any grouping.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.functions.geometry import to_numpy
from reeltone.functions.runs import (
    flatten_lists,
    list_lengths,
    lookup_indices,
    sum_by_key,
)

# Collect at most this many of the highest-weight edges. A cell with none forms its own region.
MAX_CELL_EDGES = 200_000


@dataclass(frozen=True)
class Regions:
    """A mapping from ``cells`` to region ids (``names``), each the id of a representative cell."""

    cells: np.ndarray
    names: np.ndarray

    @classmethod
    def of(cls, queries: DataFrame, sizes: DataFrame, max_size: int) -> Regions:
        """Merge cells into regions as long as their combined size is at most ``max_size``.

        ``queries`` lists the ``cells`` that each track probes, starting with its own. ``sizes``
        has the columns ``cell`` and ``count``.
        """
        edges = (
            queries.select(F.get("cells", 0).alias("a"), F.explode("cells").alias("b"))
            .filter("a != b")
            .groupBy(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
            .agg(F.count("*").alias("strength"))
            .join(sizes.toDF("low", "n_low"), "low")
            .join(sizes.toDF("high", "n_high"), "high")
            .select("low", "high", "n_low", "n_high", "strength")
        )
        top_edges = (
            edges.orderBy(F.desc("strength"), "low", "high")
            .limit(MAX_CELL_EDGES)
            .toArrow()
        )
        low, high, n_low, n_high, weights = map(to_numpy, top_edges.columns)
        cells, endpoints = np.unique(np.append(low, high), return_inverse=True)
        counts = np.zeros(len(cells))
        counts[endpoints] = np.append(n_low, n_high)
        return cls(
            cells,
            cells[
                _merge_by_greedy_matching(
                    endpoints.reshape(2, -1), weights, counts, max_size
                )
            ],
        )

    def around(self, cells_col: str) -> Column:
        """Map an array column of cell ids to its distinct region ids."""

        def lookup_regions(cell_lists: pa.Array) -> pa.Array:
            regions = flatten_lists(cell_lists).copy()
            indices = lookup_indices(regions, self.cells)
            regions[indices >= 0] = self.names[indices[indices >= 0]]
            offsets = np.append(0, np.cumsum(list_lengths(cell_lists))).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, regions)

        return F.array_distinct(
            F.arrow_udf(lookup_regions, "array<bigint>").asNondeterministic()(cells_col)
        )


def _merge_by_greedy_matching(
    endpoints: np.ndarray, weights: np.ndarray, sizes: np.ndarray, max_size: int
) -> np.ndarray:
    """Merge regions pairwise by affinity until no pair fits ``max_size``; return each cell's label."""
    labels = np.arange(len(sizes))
    while True:
        a, b = np.sort(labels[endpoints], axis=0)
        can_merge = (a != b) & (sizes[a] + sizes[b] <= max_size)
        if not can_merge.any():
            return labels
        a, b, pair_weights = sum_by_key(
            [a[can_merge], b[can_merge]], [weights[can_merge]]
        )
        affinity = pair_weights / (sizes[a] * sizes[b])
        # Defer low-affinity edges, which could fill a region and leave no room for better merges.
        order = np.argsort(-affinity)[: max(1, len(a) // 4)]
        label_map, matched = np.arange(len(sizes)), set()
        for target, source in zip(a[order].tolist(), b[order].tolist(), strict=True):
            if target not in matched and source not in matched:
                matched.update((target, source))
                label_map[source] = target
                sizes[target] += sizes[source]
        labels = label_map[labels]
