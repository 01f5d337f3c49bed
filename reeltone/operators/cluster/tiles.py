"""Pairwise comparison of two sets of vectors, in tiles of bounded size.

A large group is split into a grid. Each left row is hashed to one grid row and replicated across
it, and each right row likewise to one grid column, so every pair occurs in exactly one tile. A
tile is a matrix product within one task that returns per-row results; pairs are never
materialized as Spark rows. Groups that fit in one tile are not replicated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltone import settings
from reeltone.functions.geometry import to_numpy
from reeltone.functions.numeric import total
from reeltone.functions.runs import encode_rows, run_starts
from reeltone.operators.skew import SkewAwareLookup, estimate_row_bytes
from reeltone.sources.scratch import materialize_with_metrics

# Lower bound on the side length when tiles are shrunk to keep every core busy.
MIN_TILE_SIDE = 256
# Cost of one distance in a matrix product, relative to producing one row.
ROWS_PER_DISTANCE = 0.05
# A tile may stream this many times as many rows as it holds in memory.
STREAMED_ROWS_FACTOR = 4
# Use several partitions per tile so that large tiles rarely hash to the same partition.
PARTITIONS_PER_TILE = 4


def apply_in_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    tile_func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``tile_func`` to tiles covering every pair of left and right rows with equal ``key``.

    Both inputs should be cheap to read twice and must not contain duplicate rows.
    """
    spark = left.sparkSession
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    n_left = F.col("n_left")
    n_right = F.col("n_right")
    group_sizes, (n_distances, max_group_size) = materialize_with_metrics(
        tagged_keys.groupBy(key).agg(
            F.count_if("is_left").alias("n_left"),
            F.count_if(~F.col("is_left")).alias("n_right"),
        ),
        total(n_left.cast("double") * n_right),
        F.max(F.greatest(n_left, n_right)),
    )

    tile_side, keys = choose_tile_side(spark, n_distances), [key]
    if (max_group_size or 0) > tile_side:
        grid_shapes = group_sizes.where(F.greatest(n_left, n_right) > tile_side).select(
            key,
            F.greatest(F.ceil(n_left / tile_side), F.lit(1)).alias("n_tile_row"),
            F.greatest(F.ceil(n_right / tile_side), F.lit(1)).alias("n_tile_col"),
        )
        grid_lookup = SkewAwareLookup.computed(grid_shapes, key)
        left = _replicate_across_grid(
            left, grid_lookup, own="tile_row", every="tile_col"
        )
        right = _replicate_across_grid(
            right, grid_lookup, own="tile_col", every="tile_row"
        )
        keys += ["tile_row", "tile_col"]

    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def process_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return tile_func(left, right) if len(left) and len(right) else empty_result

    # Re-alias the columns to avoid ambiguous references when both sides come from one DataFrame.
    right = right.toDF(*right.columns)
    n_partitions = settings.estimate_partitions(spark, n_distances * ROWS_PER_DISTANCE)
    left_tiles, right_tiles = (
        df.repartition(n_partitions, *keys).groupBy(*keys) for df in (left, right)
    )
    return left_tiles.cogroup(right_tiles).applyInArrow(process_tile, schema)


def stream_through_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    tile_side: int,
    make_batch_func: Callable[[pa.Table], Callable[[pa.RecordBatch], pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Like :func:`apply_in_tiles`, but large tiles hold only about ``tile_side`` right rows.

    ``make_batch_func`` receives a tile's right rows and returns the function applied to each
    streamed batch of left rows. Both inputs must have the same columns.
    """
    keys = [key, "tile_row", "tile_col"]
    is_left = F.col("is_left")
    left = left.withColumn("is_left", F.lit(True))
    right = right.withColumn("is_left", F.lit(False))
    n_rows = F.count_if(is_left) / (STREAMED_ROWS_FACTOR * tile_side)
    n_cols = F.count_if(~is_left) / tile_side
    grid_shapes = (
        left.unionByName(right)
        .groupBy(key)
        .agg(
            F.greatest(F.ceil(n_rows), F.lit(1)).alias("n_tile_row"),
            F.greatest(F.ceil(n_cols), F.lit(1)).alias("n_tile_col"),
        )
    )
    metrics = total(F.col("n_tile_row") * F.col("n_tile_col")), total(
        estimate_row_bytes(grid_shapes)
    )
    grid_shapes, (n_tiles, n_bytes) = materialize_with_metrics(grid_shapes, *metrics)
    grid_lookup = SkewAwareLookup(grid_shapes, (key,), n_bytes)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            *key_columns, left_mask = (
                to_numpy(batch[name]) for name in (*keys, "is_left")
            )
            for start, end in pairwise(
                [*run_starts(encode_rows(*key_columns, left_mask)), len(batch)]
            ):
                yield [column[start] for column in key_columns], left_mask[
                    start
                ], batch[start:end]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tile_chunks in groupby(split_batches(batches), itemgetter(0)):
            batch_func = None
            for is_left_side, chunks in groupby(tile_chunks, itemgetter(1)):
                if not is_left_side:
                    batch_func = make_batch_func(
                        pa.Table.from_batches(map(itemgetter(2), chunks))
                    )
                elif batch_func:
                    yield from map(batch_func, map(itemgetter(2), chunks))

    return (
        _replicate_across_grid(left, grid_lookup, own="tile_row", every="tile_col")
        .unionByName(
            _replicate_across_grid(right, grid_lookup, own="tile_col", every="tile_row")
        )
        .repartition(max(1, PARTITIONS_PER_TILE * n_tiles), *keys)
        .sortWithinPartitions(*keys, "is_left")
        .mapInArrow(process_partition, schema)
    )


def apply_to_upper_triangle(
    df: DataFrame,
    id_column: str,
    tile_func: Callable[[pa.Table, pa.Table | None], pa.Table],
    schema: str,
) -> DataFrame:
    """Split ``df`` into blocks and apply ``tile_func`` to each block and each pair of blocks.

    A symmetric measure needs only this upper triangle of the grid, which halves both the tile
    count and the replication. ``df`` should be cheap to read twice.
    """
    n_rows = df.count()
    n_blocks = max(
        1, math.ceil(n_rows / choose_tile_side(df.sparkSession, n_rows**2 / 2))
    )
    blocked_df = df.withColumn("block", F.pmod(F.hash(id_column), F.lit(n_blocks)))
    return apply_to_block_pairs(
        blocked_df, n_blocks, n_rows, tile_func, schema, also_alone=True
    )


def apply_to_block_pairs(
    df: DataFrame,
    n_blocks: int,
    n_rows: int,
    tile_func: Callable[[pa.Table, pa.Table | None], pa.Table],
    schema: str,
    also_alone: bool,
) -> DataFrame:
    """Like :func:`apply_to_upper_triangle`, for a ``df`` with a zero-based ``block`` column."""
    spark = df.sparkSession
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def process_tile(block_ids: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        if block_ids[0] == block_ids[1]:
            return tile_func(tile, None)
        first, second = (
            tile.filter(pc.equal(tile["block"], block_id)) for block_id in block_ids
        )
        return tile_func(first, second) if len(first) and len(second) else empty_result

    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return (
        df.withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .where((F.col("partner") != F.col("block")) | also_alone)
        .withColumns(tile_keys)
        .repartition(
            settings.estimate_partitions(spark, n_rows**2 / 2 * ROWS_PER_DISTANCE),
            *tile_keys,
        )
        .groupBy(*tile_keys)
        .applyInArrow(process_tile, schema)
    )


def choose_tile_side(
    spark: SparkSession, n_distances: float, limit: settings.IntSetting | None = None
) -> int:
    """Return the number of rows per tile side for a job computing ``n_distances`` distances."""
    side_for_all_cores = math.ceil(
        math.sqrt(n_distances / settings.get_core_count(spark))
    )
    return min(
        (limit or settings.TILE_ROWS).get(spark), max(MIN_TILE_SIDE, side_for_all_cores)
    )


def _replicate_across_grid(
    df: DataFrame, grid_lookup: SkewAwareLookup, own: str, every: str
) -> DataFrame:
    n_buckets, n_replicas = (F.coalesce(f"n_{axis}", F.lit(1)) for axis in (own, every))
    bucketed_df = grid_lookup.attach(df, "left").withColumn(
        own, F.pmod(F.xxhash64(*df.columns), n_buckets)
    )
    return bucketed_df.select(
        *df.columns, own, F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(every)
    )
