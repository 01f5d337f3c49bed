"""Exact Ward merges, computed in rounds of reciprocal nearest neighbours.

Repeatedly merging the cheapest pair looks sequential. However, Ward linkage is reducible: the
cost of merging with a merged cluster is never below that of the cheaper of its two parts. Two
clusters that are each other's nearest neighbour by merge cost will therefore merge regardless of
any other merges (Murtagh, 1983; Sumengen et al., 2021). Each round has four steps:

1. Pack nearby clusters into blocks of bounded size.
2. Compare blocks pairwise in tiles to find each cluster's nearest neighbour outside its block.
3. That cost can only increase, so use it as a bound and merge each block up to it in one task.
4. Merge clusters from different blocks that are still reciprocal nearest neighbours.

Packing affects only the number of rounds, which is low if natural groups fit in a block. Blocks
are therefore large, and their costs are computed one slice at a time. An exact result requires
quadratic computation, but cluster pairs are never materialized as rows and only a bounded sample
is collected. A single-precision matrix product prunes nearly all candidates; costs for the rest
are computed exactly.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone import settings
from reeltone.functions.geometry import (
    ClusterCentres,
    iter_blocks,
    sort_order,
    to_arrow,
    to_numpy,
)
from reeltone.functions.vectors import apply_numpy_udf
from reeltone.operators.cluster.merging import compute_merge_levels, to_consecutive_ids
from reeltone.operators.cluster.seeding import sample_distinct
from reeltone.operators.cluster.summaries import ClusterSummaries, summarize_clusters
from reeltone.operators.cluster.tiles import apply_to_block_pairs, choose_tile_side
from reeltone.sources.scratch import materialize_with_metrics, create_small_dataframe

logger = logging.getLogger(__name__)

MERGE_COLUMNS = ("left_id", "right_id", "n_left", "n_right", "cost")
MERGE_SCHEMA = (
    "left_id bigint, right_id bigint, n_left bigint, n_right bigint, cost double"
)
# Merge costs below this are treated as zero.
COST_EPSILON = 1e-9
# Round costs to this many significant bits so that mathematically equal costs compare equal.
COST_BITS = 40
COST_TOLERANCE = 2.0 ** (2 - COST_BITS)
# Blocks are packed from the Voronoi cells of a sample of clusters.
CELLS_PER_BLOCK = 24
MAX_CELLS = 512
# Number of costs a task holds in memory at once.
COSTS_PER_SLICE = 2**21
# Stale nearest neighbours are recomputed in batches: the number of steps and minimum batch size.
COST_UPDATE_STEPS = 16
MIN_COST_UPDATES = 64
# A cluster with more candidate partners than this is screened again in double precision.
MAX_SHORTLIST = 16
# Rebuild the screening matrix once more than this fraction of its clusters has been merged away.
MAX_INACTIVE_FRACTION = 1 / 32


def compute_merges(clusters: DataFrame, n_clusters: int) -> DataFrame:
    """Return all Ward merges, unordered, for ``clusters`` with ``id``, ``n`` and ``features``."""
    spark = clusters.sparkSession
    block_rows = choose_tile_side(spark, n_clusters**2 / 2, settings.MERGE_ROWS)
    clusters = clusters.withColumn("height", F.lit(0.0))
    merge_history = create_small_dataframe(
        spark, f"merges array<struct<{MERGE_SCHEMA}>>"
    )
    while n_clusters > 1:
        merged = _merge_across_blocks(
            _merge_within_blocks(clusters, n_clusters, block_rows)
        )
        # Checkpoint the merge history with the clusters so that no earlier checkpoint stays in use.
        round_df = merged.unionByName(
            merge_history.coalesce(settings.get_core_count(spark)), True
        )
        round_df, (n_remaining,) = materialize_with_metrics(round_df, F.count("id"))
        if n_remaining == n_clusters:
            raise ArithmeticError(
                "no two clusters choose each other; are all distances finite?"
            )
        logger.info("%d clusters merged into %d", n_clusters, n_remaining)
        clusters = round_df.dropna(subset="id").drop("merges")
        n_clusters = n_remaining
        merge_history = round_df.select("merges").filter(F.size("merges") > 0)
    return merge_history.select(F.inline("merges"))


class _Clusters(NamedTuple):
    """Task-local cluster arrays. ``height`` is the cost of the merge that created each cluster."""

    id: np.ndarray
    n: np.ndarray
    height: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _Clusters:
        return cls(*(to_numpy(table[name]).copy() for name in cls._fields))

    def take(self, rows: np.ndarray | slice) -> _Clusters:
        return _Clusters(*(column[rows] for column in self))

    def merge(self, a: np.ndarray, b: np.ndarray, costs: np.ndarray) -> pa.StructArray:
        """Merge rows ``b`` into rows ``a`` in place, keeping heights monotonic despite rounding."""
        self.height[a] = np.max([costs, self.height[a], self.height[b]], axis=0)
        merges = [self.id[a], self.id[b], self.n[a], self.n[b], self.height[a]]
        self.n[a] += self.n[b]
        self.features[a] += (self.features[b] - self.features[a]) * (
            self.n[b] / self.n[a]
        )[:, None]
        return pa.StructArray.from_arrays(merges, MERGE_COLUMNS)


class _NormalizedMeans(NamedTuple):
    """Means for matrix products, centred on ``origin`` and scaled by ``unit`` into [-1, 1]."""

    origin: np.ndarray
    unit: float
    rows: np.ndarray

    @classmethod
    def of(
        cls, own: _Clusters, others: _Clusters, dtype: type = np.float32
    ) -> _NormalizedMeans:
        """Build one row per cluster in ``others``, to compare with ``own`` or merges of ``own``."""
        origin = own.features.mean(axis=0)
        scale = max(
            1.0, *(np.abs(side.features - origin).max() for side in (own, others))
        )
        screen = cls(origin, scale, np.ones((len(others.id), len(origin) + 2), dtype))
        screen.move(slice(None), others.features)
        return screen

    def move(self, rows: np.ndarray | slice, features: np.ndarray) -> None:
        y = (features - self.origin) / self.unit
        self.rows[rows, :-2], self.rows[rows, -1] = y, np.einsum("ij,ij->i", y, y)

    def vacate(self, rows: np.ndarray) -> None:
        self.rows[rows, -1] = np.inf

    def shortlist(
        self, own: _Clusters, others: _Clusters
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (``own``, ``others``) index pairs covering each ``own`` row's nearest neighbour."""
        x = (own.features - self.origin) / self.unit
        dtype = self.rows.dtype
        squared_norms = np.einsum("ij,ij->i", x, x)
        # With two extra columns on each side, one matrix product gives |x|^2 - 2xy + |y|^2.
        with np.errstate(invalid="ignore"):
            approx_costs = (
                np.column_stack([-2 * x, squared_norms, np.ones(len(x))]).astype(dtype)
                @ self.rows.T
            )
        approx_costs /= np.add.outer(
            *((1 / side.n).astype(dtype) for side in (own, others))
        )
        self_indices = np.searchsorted(others.id[:-1], own.id)
        has_self_match = others.id[self_indices] == own.id
        approx_costs[has_self_match, self_indices[has_self_match]] = np.inf

        # A squared distance d is off by at most rel_error * (|x|^2 + |y|^2); |y|^2 <= 2|x|^2 + 2d.
        rel_error = (len(self.origin) + 8) * float(np.finfo(dtype).eps)
        abs_error = (
            3 * own.n * (rel_error * squared_norms + np.sqrt(np.finfo(dtype).tiny))
        )
        cutoff = (approx_costs.min(axis=1) + abs_error) * (
            1 + 5 * rel_error + COST_TOLERANCE
        ) + abs_error
        cutoff += COST_EPSILON / self.unit**2 * (1 + 5 * rel_error)
        return np.divmod(
            np.flatnonzero(approx_costs < cutoff.astype(dtype)[:, None]), len(others.id)
        )


def _assign_blocks(
    clusters: DataFrame, n_clusters: int, block_rows: int
) -> tuple[DataFrame, int]:
    """Return the clusters with a ``block`` column, and the block count. Oversized cells are split."""
    if n_clusters <= block_rows:
        return clusters.withColumn("block", F.lit(0)), 1
    n_cells = min(MAX_CELLS, CELLS_PER_BLOCK * n_clusters // block_rows)
    pivots = ClusterCentres.numbered(sample_distinct(clusters, n_cells))
    cells = summarize_clusters(clusters, pivots.nearest)
    bin_ids = _pack_cells(cells, block_rows)
    blocks_per_bin = -(-cells.relabelled(bin_ids).n // block_rows)
    cell_ids = cells.cluster_id
    block_offsets = np.cumsum(blocks_per_bin) - blocks_per_bin

    def compute_block_ids(features: np.ndarray, id_hashes: np.ndarray) -> np.ndarray:
        row_bins = bin_ids[np.searchsorted(cell_ids, pivots.nearest(features)[0])]
        return block_offsets[row_bins] + id_hashes % blocks_per_bin[row_bins]

    block = apply_numpy_udf(compute_block_ids, "int", "features", F.hash("id"))
    return clusters.withColumn("block", block), int(blocks_per_bin.sum())


def _pack_cells(cells: ClusterSummaries, block_rows: int) -> np.ndarray:
    """Return each cell's bin id, merging the closest cells as long as they fit in a block."""

    def size_capped_linkage(
        n: float, other_n: np.ndarray, distance: np.ndarray
    ) -> np.ndarray:
        return np.where(n + other_n <= block_rows, distance, np.inf)

    def all_bins_fit(bin_ids: np.ndarray) -> bool:
        return (
            (np.bincount(bin_ids, cells.n) <= block_rows) | (np.bincount(bin_ids) == 1)
        ).all()

    levels = map(
        to_consecutive_ids,
        reversed(compute_merge_levels(cells, 1, size_capped_linkage).values()),
    )
    return next(filter(all_bins_fit, levels))


def _merge_within_blocks(
    clusters: DataFrame, n_clusters: int, block_rows: int
) -> DataFrame:
    blocked_df, n_blocks = _assign_blocks(clusters, n_clusters, block_rows)
    schema = "block int, id bigint, cost double, partner bigint"
    external_neighbours = (
        apply_to_block_pairs(
            blocked_df,
            n_blocks,
            n_clusters,
            _best_partners_in_tile,
            schema,
            also_alone=False,
        )
        .groupBy("block", "id")
        .agg(F.min(F.struct("cost", "partner")).alias("offer"))
        .select("block", "id", "offer.*")
    )
    # Use one partition per block: with so few keys, hash collisions would leave cores idle.
    blocks, external_neighbours = (
        df.repartitionById(n_blocks, F.col("block")).groupBy("block")
        for df in (blocked_df, external_neighbours)
    )
    return blocks.cogroup(external_neighbours).applyInArrow(
        _merge_in_block,
        "id bigint, n bigint, height double, features array<double>, cost double, partner bigint, "
        f"merges array<struct<{MERGE_SCHEMA}>>",
    )


def _merge_across_blocks(clusters: DataFrame) -> DataFrame:
    """Group clusters by their unordered (``id``, ``partner``) key and merge reciprocal pairs."""
    row_struct = F.struct(*clusters.columns)
    pairs = clusters.groupBy(F.least("id", "partner"), F.greatest("id", "partner")).agg(
        F.min_by(row_struct, "id").alias("a"), F.max_by(row_struct, "id").alias("b")
    )
    a, b = F.col("a"), F.col("b")
    n = a["n"] + b["n"]
    height = F.greatest(a["cost"], a["height"], b["height"])
    merge = F.struct(a["id"], b["id"], a["n"], b["n"], height).cast(
        f"struct<{MERGE_SCHEMA}>"
    )
    merged_columns = {
        "n": n,
        "height": height,
        "features": F.zip_with(
            "a.features", "b.features", lambda x, y: x + (y - x) * (b["n"] / n)
        ),
        "merges": F.concat(a["merges"], b["merges"], F.array(merge)),
    }
    is_unpaired = a["id"] == b["id"]
    output_columns = (
        F.when(is_unpaired, a[name]).otherwise(column).alias(name)
        for name, column in merged_columns.items()
    )
    return pairs.select("a.id", *output_columns)


def _best_partners_in_tile(first: pa.Table, second: pa.Table) -> pa.Table:
    """For each cluster in either block, return its nearest neighbour in the other block."""
    first = first.sort_by("id")
    second = second.sort_by("id")
    a, b = _Clusters.of(first), _Clusters.of(second)
    results = []
    for table, own, others in ((first, a, b), (second, b, a)):
        rows, partners, cost = _cheapest(own, others)
        keys = {name: table[name].take(rows) for name in ("block", "id")}
        results.append(pa.table(keys | {"cost": cost, "partner": others.id[partners]}))
    return pa.concat_tables(results)


def _merge_in_block(block: pa.Table, offers: pa.Table) -> pa.Table:
    """Merge reciprocal nearest neighbours within a block and return the remaining clusters.

    ``offers`` holds each cluster's nearest neighbour outside the block. The output ``partner`` is
    that neighbour if the cluster should merge with it next, or else the cluster's own id.

    A merged cluster has no known external neighbour, but the lower of its two parts' external
    costs is a lower bound. The first output row holds all of the block's ``merges``.
    """
    clusters = _Clusters.of(block.sort_by("id"))
    rows = np.arange(len(block))
    ids, (cost, bound) = clusters.id, np.full((2, len(rows)), np.inf)
    nearest = rows.copy()
    external_ids = ids.copy()
    external_rows = np.searchsorted(ids, offers["id"])
    bound[external_rows], external_ids[external_rows] = (
        offers["cost"],
        offers["partner"],
    )

    active, stale, is_current, merges = rows, rows, np.zeros(len(rows), bool), []
    screen_rows = rows
    others = clusters
    screen = _NormalizedMeans.of(clusters, clusters)
    while len(stale):
        if len(active) < (1 - MAX_INACTIVE_FRACTION) * len(screen_rows):
            screen = screen._replace(
                rows=screen.rows[np.searchsorted(screen_rows, active)]
            )
            screen_rows = active
            others = clusters.take(active)
        matched, partners, costs = _cheapest(clusters.take(stale), others, screen)
        cost[stale], is_current[stale] = np.inf, True
        nearest[stale[matched]], cost[stale[matched]] = screen_rows[partners], costs
        wins_tiebreak = (external_ids != ids) & (ids[nearest] < external_ids)
        prefers_local = is_current & (
            (cost < bound) | ((cost == bound) & wins_tiebreak)
        )
        a = active[
            (
                (nearest[nearest] == rows)
                & (rows < nearest)
                & prefers_local
                & prefers_local[nearest]
            )[active]
        ]
        b = nearest[a]
        merges.append(clusters.merge(a, b, cost[a]))
        bound[a], external_ids[a] = np.minimum(bound[a], bound[b]), ids[a]
        updated_rows = np.searchsorted(screen_rows, a)
        others.n[updated_rows], others.features[updated_rows] = (
            clusters.n[a],
            clusters.features[a],
        )
        screen.move(updated_rows, clusters.features[a])
        screen.vacate(np.searchsorted(screen_rows, b))
        active = np.delete(active, np.searchsorted(active, b))
        is_current[np.isin(nearest, [a, b])] = False
        # Costs only increase, so skip clusters that already exceed their bound. Defer higher-cost
        # clusters, since most of the neighbours they would find now will merge before they do.
        pending = active[(~is_current & (cost <= bound * (1 + COST_TOLERANCE)))[active]]
        n_updates = max(MIN_COST_UPDATES, len(pending) // COST_UPDATE_STEPS)
        stale = pending[np.argsort(cost[pending])[:n_updates]]

    columns = clusters._asdict() | {
        "cost": bound,
        "partner": np.where(prefers_local, ids, external_ids),
    }
    block_merges = pa.concat_arrays(merges)
    merges_column = pa.ListArray.from_arrays(
        [0] + [len(block_merges)] * len(active), block_merges
    )
    return pa.table(
        {name: to_arrow(columns[name][active]) for name in columns}
        | {"merges": merges_column}
    )


def _cheapest(
    own: _Clusters, others: _Clusters, screen: _NormalizedMeans | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices in ``own``, their nearest neighbours' rows in ``others``, and the costs.

    Ties go to the lowest id. ``others`` must be sorted by id. Pass a prebuilt ``screen`` of
    ``others`` to reuse it across calls.
    """
    screen = screen or _NormalizedMeans.of(own, others)
    results = []
    chunk_size = max(1, COSTS_PER_SLICE // len(others.id))
    for start in range(0, len(own.id), chunk_size):
        chunk = own.take(slice(start, start + chunk_size))
        shortlist = _prune_shortlist(chunk, others, *screen.shortlist(chunk, others))
        rows, partners, costs = _cheapest_from_shortlist(chunk, others, *shortlist)
        results.append((start + rows, partners, costs))
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _prune_shortlist(
    own: _Clusters, others: _Clusters, rows: np.ndarray, partners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Rescreen rows that have more than ``MAX_SHORTLIST`` candidates in double precision."""
    exceeds_limit = (np.bincount(rows) > MAX_SHORTLIST)[rows]
    if not exceeds_limit.any():
        return rows, partners
    rescreen_rows, candidates = (
        np.flatnonzero(np.bincount(side[exceeds_limit])) for side in (rows, partners)
    )
    own = own.take(rescreen_rows)
    others = others.take(candidates)
    i, j = _NormalizedMeans.of(own, others, np.float64).shortlist(own, others)
    return np.append(rows[~exceeds_limit], rescreen_rows[i]), np.append(
        partners[~exceeds_limit], candidates[j]
    )


def _cheapest_from_shortlist(
    own: _Clusters, others: _Clusters, rows: np.ndarray, partners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`_cheapest`, over a shortlist. Costs are computed exactly, so are symmetric."""
    squared_distances = [np.zeros(0)]
    for row_chunk, partner_chunk in zip(
        iter_blocks(rows), iter_blocks(partners), strict=True
    ):
        squared_distances.append(
            ((own.features[row_chunk] - others.features[partner_chunk]) ** 2).sum(
                axis=1
            )
        )
    exact_costs = np.concatenate(squared_distances) / (
        1 / own.n[rows] + 1 / others.n[partners]
    )
    mantissas, exponents = np.frexp(
        np.where(exact_costs < COST_EPSILON, 0, exact_costs)
    )
    costs = np.ldexp(np.rint(np.ldexp(mantissas, COST_BITS)), exponents - COST_BITS)
    order = sort_order(rows, costs, others.id[partners])
    best = order[np.diff(rows[order], prepend=-1) > 0]
    return rows[best], partners[best], costs[best]
