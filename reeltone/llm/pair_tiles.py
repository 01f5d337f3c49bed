"""Count pairs of frequency-ranked ids by direct addressing.

The pair matrix is split into square tiles. Because the most frequent ids come first, most
occurrences fall in a few tiles. Those are counted in dense arrays, without hashing or sorting
the pairs; the remaining sparse tiles are counted as a sorted coordinate list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone import settings
from reeltone.functions.geometry import to_numpy
from reeltone.functions.vectors import apply_numpy_udf
from reeltone.llm.corpus import KEYS_PER_BLOOM_WORD, MAX_SIEVE_WORDS
from reeltone.llm.tokens import mix64

TILE_SIDE_BITS = 7
TILE_SIDE = 2**TILE_SIDE_BITS
TILE_BITS = 2 * TILE_SIDE_BITS
TILE_CELLS = 2**TILE_BITS
# A dense tile has at least one occurrence per this many cells, which bounds the dense array size.
CELLS_PER_OCCURRENCE = 4
# Target number of occurrences whose partial counts are aggregated in one partition.
OCCURRENCES_PER_PARTITION = 2**20

PARTIAL_COUNTS_SCHEMA = "parcel int, cells binary, counts binary"


@dataclass(frozen=True)
class TileGrid:
    """Maps matrix coordinates to cell ids, tile by tile and in row-major order within a tile."""

    n_rows: int
    n_columns: int

    def __post_init__(self):
        if (self.n_rows + TILE_SIDE) * (self.n_columns + TILE_SIDE) >= 2**63:
            raise OverflowError(
                f"{self.n_rows} by {self.n_columns} cells exceed 64-bit addresses"
            )

    @property
    def tiles_across(self) -> int:
        return self.n_columns // TILE_SIDE + 1

    def cells(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        tiles = (rows >> TILE_SIDE_BITS) * self.tiles_across + (
            columns >> TILE_SIDE_BITS
        )
        return (
            tiles << TILE_BITS
            | (rows & TILE_SIDE - 1) << TILE_SIDE_BITS
            | columns & TILE_SIDE - 1
        )

    def coordinates(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert cell ids back to rows and columns; the inverse of :meth:`cells`."""
        tile_rows, tile_columns = np.divmod(cells >> TILE_BITS, self.tiles_across)
        rows, columns = np.divmod(cells & TILE_CELLS - 1, TILE_SIDE)
        return tile_rows * TILE_SIDE + rows, tile_columns * TILE_SIDE + columns


@dataclass(frozen=True)
class CellBloomFilter:
    """A size-bounded Bloom filter. False positives rise as it fills; it has no false negatives."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, n_cells: int) -> CellBloomFilter:
        n_words = min(MAX_SIEVE_WORDS, n_cells // KEYS_PER_BLOOM_WORD + 1)
        positions = apply_numpy_udf(
            lambda cells: _bloom_positions(cells, n_words),
            "word bigint, bits bigint",
            column,
        )
        by_word = df.select(positions.alias("marks")).groupBy("marks.word")
        word_indices, masks = map(
            to_numpy, by_word.agg(F.bit_or("marks.bits")).toArrow().columns
        )
        words = np.zeros(n_words, np.int64)
        words[word_indices] = masks
        return cls(words)

    def passes(self, cells: np.ndarray) -> np.ndarray:
        word_indices, masks = _bloom_positions(cells, len(self.words))
        return self.words[word_indices] & masks == masks


def count_cells(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``cells`` and their counts, with cells of dense tiles first."""
    encoded = pa.array(cells >> TILE_BITS).dictionary_encode()
    tiles = encoded.dictionary.to_numpy()
    tile_indices = encoded.indices.to_numpy()
    is_dense = np.bincount(tile_indices) * CELLS_PER_OCCURRENCE >= TILE_CELLS
    in_dense = is_dense[tile_indices]

    slots = (np.cumsum(is_dense) - 1)[tile_indices[in_dense]]
    dense_counts = np.bincount(slots << TILE_BITS | cells[in_dense] & TILE_CELLS - 1)
    nonzero = np.flatnonzero(dense_counts)
    dense_cells = (
        tiles[is_dense][nonzero >> TILE_BITS] << TILE_BITS | nonzero & TILE_CELLS - 1
    )

    sparse_cells, sparse_counts = np.unique(cells[~in_dense], return_counts=True)
    return np.r_[dense_cells, sparse_cells], np.r_[dense_counts[nonzero], sparse_counts]


def choose_partition_count(spark: SparkSession, n_occurrences: int) -> int:
    """Return a partition count that keeps partitions small and gives every core at least one."""
    return max(
        settings.get_core_count(spark),
        math.ceil(n_occurrences / OCCURRENCES_PER_PARTITION),
    )


def partition_counts(
    cells: np.ndarray, counts: np.ndarray, n_partitions: int
) -> pa.RecordBatch:
    """Pack partial counts into rows of :data:`PARTIAL_COUNTS_SCHEMA`.

    The rows of a tile are hash-partitioned, so the densest tile is spread across many partitions.
    """
    partition_ids = (
        mix64(cells.view(np.uint64) >> TILE_SIDE_BITS) % n_partitions
    ).astype(np.int32)
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(n_partitions)), kind="stable"
    )
    starts = np.flatnonzero(np.diff(partition_ids[order], prepend=-1))
    offsets = pa.py_buffer(
        (np.r_[starts, len(cells)] * cells.itemsize).astype(np.int32)
    )

    def pack(values: np.ndarray) -> pa.Array:
        data = pa.py_buffer(values[order])
        return pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, data])

    return pa.record_batch(
        {
            "parcel": partition_ids[order[starts]],
            "cells": pack(cells),
            "counts": pack(counts),
        }
    )


def find_frequent_cells(
    partial_counts: DataFrame, grid: TileGrid, n_partitions: int, min_count: int
) -> DataFrame:
    """Return ``key``, ``row``, ``column`` and total count ``f`` of cells reaching ``min_count``."""

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = counts = np.zeros(0, np.int64)
        for batch in batches:
            cells, counts = _sum_by_cell(
                np.r_[cells, _unpack_int64(batch["cells"])],
                np.r_[counts, _unpack_int64(batch["counts"])],
            )
        is_frequent = counts >= min_count
        rows, columns = grid.coordinates(cells[is_frequent])
        yield pa.record_batch(
            {
                "key": cells[is_frequent],
                "row": rows,
                "column": columns,
                "f": counts[is_frequent],
            }
        )

    spark = partial_counts.sparkSession
    n_tasks = min(
        n_partitions,
        max(settings.get_core_count(spark), settings.get_shuffle_partitions(spark)),
    )
    by_partition = partial_counts.repartition(n_tasks, "parcel").groupBy("parcel")
    return by_partition.applyInArrow(
        merge_counts, "key bigint, row bigint, column bigint, f bigint"
    )


def _bloom_positions(cells: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's Bloom filter word index and the mask of its three bits in that word."""
    hashes = mix64(cells.view(np.uint64)).view(np.int64)
    return hashes % n_words, np.bitwise_or.reduce(
        [1 << (hashes >> shift & 63) for shift in (46, 52, 58)]
    )


def _unpack_int64(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.int64)


def _sum_by_cell(
    cells: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(cells)
    cells = cells[order]
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    return cells[starts], np.add.reduceat(counts[order], starts)
