"""Approximate nearest neighbour search for every track, in roughly O(n log n) time.

About one in a thousand distinct vectors is sampled as a *pivot*, and each track is assigned to the
*cell* of its nearest pivot. A query probes only the cells of its few nearest pivots. Finding those
pivots is the same problem a thousand times smaller, so it is solved recursively until a level is
small enough to send to every task. Reported distances are exact.

Cells that are probed by the same tracks are grouped into a *region*. A vector is shuffled once per
region that it probes, regardless of how many of that region's cells it searches.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone import settings
from reeltone.functions.geometry import groups, nearest_neighbors, sort_order, to_numpy
from reeltone.functions.runs import flatten_lists, list_lengths
from reeltone.functions.vectors import apply_numpy_udf
from reeltone.operators.cluster.regions import Regions
from reeltone.operators.cluster.seeding import sample_distinct
from reeltone.operators.cluster.tiles import stream_through_tiles
from reeltone.operators.ordering import top_n_per_group
from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.scratch import materialize

CELL_SIZE = 1024
MIN_PROBES = 3
# Maximum number of tracks assigned to a region, as a multiple of the tile side length.
TILE_SIDES_PER_REGION = 32
NEIGHBORS_SCHEMA = "track_id bigint, distance array<double>, neighbor_id array<bigint>"


def find_nearest_tracks(
    vectors: DataFrame,
    size: int = 10,
    probes: int | None = None,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find ``size`` neighbours per track: ``track_id``, ``rank``, ``neighbor_id``, ``distance``.

    ``probes`` is the number of cells searched per track. Higher values improve recall at
    proportional cost; the default grows with the logarithm of the cell count.
    """
    vectors = vectors.select(
        "track_id", "features", F.xxhash64("features").alias("content")
    )
    ((n_distinct,),) = vectors.agg(F.approx_count_distinct("content")).collect()
    pivot_counts = [max(1, math.ceil(n_distinct / cell_size))]
    while pivot_counts[-1] > cell_size:
        pivot_counts.append(math.ceil(pivot_counts[-1] / cell_size))
    probes = probes or max(MIN_PROBES, math.ceil(1.5 * math.log2(pivot_counts[0]) - 4))
    n_cells = max(probes, size + 1)

    top_pivots = sample_distinct(vectors, pivot_counts.pop())
    cells = apply_numpy_udf(
        lambda batch: nearest_neighbors(batch, top_pivots, n_cells)[0],
        "array<bigint>",
        "features",
    )
    assigned = materialize(vectors.withColumn("cells", cells))
    for n_pivots in reversed(pivot_counts):
        pivots = assigned.filter(
            F.col("content") / 2.0**64 + 0.5 < n_pivots / n_distinct
        )
        matches = _search(assigned, _limit_duplicates(pivots, 1), n_cells, probes)
        cells = matches.select("track_id", F.col("nearest.neighbor_id").alias("cells"))
        assigned = materialize(vectors.join(cells.hint("merge"), "track_id"))

    # Fetch one extra neighbour, because a track usually matches itself.
    matches = _search(assigned, _limit_duplicates(assigned, size + 1), size + 1, probes)
    neighbors = F.filter(
        "nearest", lambda neighbor: neighbor["neighbor_id"] != F.col("track_id")
    )
    ranked = matches.select(
        "track_id", F.posexplode(F.slice(neighbors, 1, size)).alias("place", "near")
    )
    rank = (F.col("place") + 1).alias("rank")
    return ranked.select("track_id", rank, "near.neighbor_id", "near.distance")


def _limit_duplicates(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` lowest track ids for each distinct vector.

    Distance ties are broken by id, so the other duplicates can never rank in the top ``max_copies``.
    """
    ids = df.select("content", "track_id")
    ranked = top_n_per_group(ids, ["content"], ["track_id"], max_copies + 1)
    cutoffs = ranked.filter(F.col("rank") > max_copies).selectExpr(
        "content", "track_id AS surplus_from"
    )
    joined = SkewAwareLookup.computed(cutoffs, "content").attach(
        df, "left", spread_by=["track_id"]
    )
    return joined.filter("surplus_from IS NULL OR track_id < surplus_from").drop(
        "surplus_from"
    )


def _search(
    queries: DataFrame, targets: DataFrame, keep: int, probes: int
) -> DataFrame:
    """Find each query's ``keep`` ``nearest`` targets in the first ``probes`` of its ``cells``.

    Queries with too few results are retried against all of their cells. Each query lists at least
    ``keep`` cells, or every cell if there are fewer, and no cell is empty.
    """
    indexed = targets.select(
        "track_id", "features", F.slice("cells", 1, 1).alias("cells")
    )
    matches = materialize(
        _search_cells(queries, F.slice("cells", 1, probes), indexed, keep)
    )
    is_incomplete = F.size("nearest") < keep
    if matches.filter(is_incomplete).isEmpty():
        return matches
    retry_queries = queries.join(
        matches.filter(is_incomplete).hint("merge"), "track_id", "left_semi"
    )
    retry_matches = _search_cells(retry_queries, F.col("cells"), indexed, keep)
    return matches.filter(~is_incomplete).unionByName(retry_matches)


def _search_cells(
    queries: DataFrame, cells: Column, targets: DataFrame, keep: int
) -> DataFrame:
    spark = queries.sparkSession
    probe_df = queries.select("track_id", "features", cells.alias("cells"))
    side = settings.TILE_ROWS.get(spark)
    limit = min(
        TILE_SIDES_PER_REGION * side,
        max(side, probe_df.count() // settings.get_core_count(spark)),
    )
    cell_sizes = materialize(targets.groupBy(F.col("cells")[0].alias("cell")).count())
    regions = Regions.of(probe_df, cell_sizes, limit)
    inputs = (
        df.withColumn("regions", regions.around("cells")).select(
            *df.columns, F.explode("regions").alias("region")
        )
        for df in (probe_df, targets)
    )
    candidates = F.flatten(F.collect_list(F.arrays_zip("distance", "neighbor_id")))
    return (
        stream_through_tiles(
            *inputs,
            "region",
            limit,
            partial(_make_cell_searcher, keep, side),
            NEIGHBORS_SCHEMA,
        )
        .groupBy("track_id")
        .agg(F.slice(F.sort_array(candidates), 1, keep).alias("nearest"))
    )


def _make_cell_searcher(
    keep: int, side: int, hosts: pa.Table
) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Index ``hosts`` by cell and return a function that finds each query's nearest in its cells."""
    ids = to_numpy(hosts["track_id"])
    points = to_numpy(hosts["features"])
    chunks_by_cell = {}
    host_cells = flatten_lists(hosts["cells"])
    for rows in groups(host_cells):
        sorted_rows = rows[np.argsort(ids[rows])]
        chunks_by_cell[host_cells[rows[0]]] = np.array_split(
            sorted_rows, math.ceil(len(rows) / side)
        )

    def search(queries: pa.RecordBatch) -> pa.RecordBatch:
        vectors = to_numpy(queries["features"])
        cells = flatten_lists(queries["cells"])
        query_rows = np.repeat(np.arange(len(queries)), list_lengths(queries["cells"]))
        # NaN marks unfilled result slots and sorts last.
        distances = np.full((len(queries), keep), np.nan)
        neighbors = np.zeros(distances.shape, np.int64)
        for cell_probes in groups(cells):
            rows = query_rows[cell_probes]
            for chunk in chunks_by_cell.get(cells[cell_probes[0]], ()):
                nearest, chunk_distances = _nearest_rows_stable(
                    vectors[rows], points[chunk], keep
                )
                merged = (
                    np.c_[distances[rows], chunk_distances],
                    np.c_[neighbors[rows], ids[chunk[nearest]]],
                )
                top_k = sort_order(*merged)[:, :keep]
                distances[rows], neighbors[rows] = (
                    np.take_along_axis(x, top_k, 1) for x in merged
                )

        is_found = ~np.isnan(distances)
        offsets = np.append(0, np.cumsum(is_found.sum(axis=1))).astype(np.int32)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, x[is_found])
            for x in (distances, neighbors)
        )
        names = ["track_id", "distance", "neighbor_id"]
        return pa.record_batch([queries["track_id"], *list_arrays], names)

    return search


def _nearest_rows_stable(
    a: np.ndarray, b: np.ndarray, keep: int, n_extra: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Run :func:`nearest_neighbors`, breaking ties at the cutoff by row order in ``b``."""
    rows, distances = nearest_neighbors(a, b, keep + n_extra)
    if (
        keep + n_extra < len(b)
        and (tied := distances[:, keep - 1] == distances[:, -1]).any()
    ):
        rows[tied, :keep], distances[tied, :keep] = _nearest_rows_stable(
            a[tied], b, keep, 8 * n_extra
        )
    return rows[:, :keep], distances[:, :keep]
