"""Connected components within groups, without materializing all pairs.

Members are compared inside tasks, one bounded-size tile at a time, and each tile returns only a
spanning forest. Pairs that are already connected are skipped.

A group that fits in one tile takes a single pass. A larger group is split into blocks, and each
block is first compared with itself and with the pivot, the group's lowest node. Members connected
to the pivot are in the same component and need no further comparison with each other, so a huge
group of near-duplicates has roughly linear cost. The unresolved members are then compared with
all others, tile by tile, so that no edge is missed. That is quadratic in their number, so a group
with many of them is first subdivided by a caller-supplied function, which must preserve every edge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.scratch import materialize, materialize_with_metrics

BLOCK_BYTES = 8 * 2**20
# Above this many blocks of unresolved members, regrouping is cheaper than pairwise comparison.
MAX_UNLINKED_BLOCKS = 4

# Takes the members of a tile and returns a predicate. The predicate takes one member's index
# and an array of candidate indices, and returns the candidates linked to that member.
LinkPredicateFactory = Callable[
    [pa.StructArray], Callable[[int, np.ndarray], np.ndarray]
]


def find_spanning_edges(
    members: DataFrame,
    new_test: LinkPredicateFactory,
    block_rows: int,
    n_bytes: Column,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connectivity as each group's linked pairs.

    ``members`` has ``group``, ``node`` and any columns the predicate reads. A block holds about
    ``block_rows`` members, or fewer if their total ``n_bytes`` reaches :data:`BLOCK_BYTES`.
    ``regroup`` assigns members to smaller groups and must keep every linked pair together.
    """
    payload = [name for name in members.columns if name not in ("group", "node")]
    block_fraction = F.least(
        F.lit(1.0), F.greatest(F.lit(1 / block_rows), n_bytes / BLOCK_BYTES)
    )
    members = materialize(members.withColumn("share", block_fraction))
    large_groups = SkewAwareLookup.counted(
        members.groupBy("group")
        .agg(
            F.ceil(F.sum("share")).alias("n_blocks"),
            F.min("node").alias("pivot"),
            _row_count(),
        )
        .filter(F.col("n_blocks") > 1),
        "group",
    )
    sized_df = large_groups.attach(members, "left", spread_by=["node"])
    edges_df = materialize(
        _link_tiles(_build_pivot_blocks(sized_df), payload, new_test)
    )
    if large_groups.is_empty():
        return edges_df.select("node", "root")

    roots_df = sized_df.filter("n_blocks > 1").join(edges_df, ["group", "node"], "left")
    roots_df = materialize(
        roots_df.withColumn("root", F.coalesce("root", "node")).drop("n_rows")
    )
    needs_regroup = (F.col("n_loose") > MAX_UNLINKED_BLOCKS) & F.lit(
        regroup is not None
    )
    counts_df, (n_to_regroup,) = materialize_with_metrics(
        _find_unresolved_groups(roots_df), F.count_if(needs_regroup)
    )
    remaining_df = SkewAwareLookup.counted(counts_df, "group").attach(
        roots_df, spread_by=["node"]
    )
    tile_edges_df = materialize(
        _link_tiles(
            _build_remaining_tiles(remaining_df.filter(~needs_regroup)),
            payload,
            new_test,
        )
    )
    edges_df = edges_df.union(tile_edges_df).select("node", "root")
    if not n_to_regroup:
        return edges_df
    regrouped_df = regroup(
        remaining_df.filter(needs_regroup).select("group", "node", *payload)
    )
    return edges_df.union(
        find_spanning_edges(regrouped_df, new_test, block_rows, n_bytes)
    )


def _row_count() -> Column:
    return F.count("*").alias("n_rows")


def _build_pivot_blocks(sized_df: DataFrame) -> DataFrame:
    hashed_block = F.array(F.pmod(F.xxhash64("node"), F.coalesce("n_blocks", F.lit(1))))
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    blocks = F.when(F.col("node") == F.col("pivot"), all_blocks).otherwise(hashed_block)
    assigned_df = sized_df.withColumn("block", F.explode(blocks))
    return assigned_df.withColumns({"partner": F.col("block"), "root": F.col("node")})


def _find_unresolved_groups(roots_df: DataFrame) -> DataFrame:
    """Return the groups with members not connected to the pivot.

    ``n_loose`` and ``n_tied`` count the blocks of unresolved and pivot-connected members.
    """
    is_unresolved = F.col("root") != F.col("pivot")
    counts_df = roots_df.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_unresolved, F.col("share")))).alias("n_loose"),
        F.ceil(F.sum(F.when(~is_unresolved, F.col("share")))).alias("n_tied"),
        _row_count(),
    )
    return counts_df.filter(F.col("n_loose") > 0)


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Pair unresolved blocks, numbered first, with all blocks; skip pairs of resolved blocks."""
    is_unresolved = F.col("root") != F.col("pivot")
    node_hash = F.xxhash64("node")
    n_unresolved = F.col("n_loose")
    n_resolved = F.col("n_tied")
    block = F.when(is_unresolved, F.pmod(node_hash, n_unresolved)).otherwise(
        n_unresolved + F.pmod(node_hash, n_resolved)
    )
    n_partners = F.when(is_unresolved, n_unresolved + n_resolved).otherwise(
        n_unresolved
    )
    partner = F.explode(F.sequence(F.lit(0), n_partners - 1))
    return members.withColumn("block", block).withColumn("partner", partner)


def _link_tiles(
    placed: DataFrame, payload: list[str], new_test: LinkPredicateFactory
) -> DataFrame:
    """Compare each ``block`` with its ``partner`` and return the nodes whose ``root`` decreased."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            tiles = batch["members"]
            members = tiles.flatten()
            roots = np.concatenate(
                [_find_component_roots(tile.values, new_test) for tile in tiles]
            )
            groups = batch["group"].take(tiles.value_parent_indices())
            edges = pa.record_batch(
                {"group": groups, "node": members.field("node"), "root": roots}
            )
            yield edges.filter(roots != members.field("root").to_numpy())

    tile_key = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return (
        placed.withColumns(tile_key)
        .repartition("group", *tile_key)
        .groupBy("group", *tile_key)
        .agg(
            F.collect_list(F.struct("node", "root", "block", *payload)).alias("members")
        )
        .mapInArrow(find_edges, "group bigint, node bigint, root bigint")
    )


def _find_component_roots(
    members: pa.StructArray, new_test: LinkPredicateFactory
) -> np.ndarray:
    """Return the lowest root in each member's connected component within one tile."""
    find_neighbors = new_test(members)
    roots = members.field("root").to_numpy().copy()
    blocks = members.field("block").to_numpy()
    is_candidate = blocks == blocks.max()
    for index in np.flatnonzero(blocks == blocks.min()):
        is_candidate[index] = False
        (candidates,) = np.nonzero(is_candidate & (roots != roots[index]))
        if len(candidates) and len(neighbors := find_neighbors(index, candidates)):
            merged_roots = np.sort(np.append(roots[neighbors], roots[index]))
            roots[
                merged_roots.take(np.searchsorted(merged_roots, roots), mode="clip")
                == roots
            ] = merged_roots[0]
    return roots
