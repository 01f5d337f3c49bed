"""In-memory sorting and grouping of integer columns within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltone.functions.geometry import to_numpy

_GOLDEN_RATIO_BITS = np.uint64(0x9E3779B97F4A7C15)


def encode_rows(*columns: np.ndarray) -> np.ndarray:
    """Encode each row as a single integer that preserves the lexicographic order of ``columns``."""
    codes = np.zeros(len(columns[0]), np.int64)
    n_codes = 1
    for column in columns if len(codes) else ():
        n_values = int(column.max()) - int(column.min()) + 1
        if n_codes * n_values >= 2**63 and n_values > len(codes):
            column, n_values = _dense_ranks(column)
        if n_codes * n_values >= 2**63:
            codes, n_codes = _dense_ranks(codes)
        codes *= n_values
        codes += column - np.int64(column.min())
        n_codes *= n_values
    return codes


def encode_arrow_keys(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Apply :func:`encode_rows` to Arrow key columns. As in Spark, null sorts first and NaN last."""
    columns = []
    for column in table.select(keys).columns:
        if column.null_count:
            columns.append(to_numpy(column.is_valid()))
        if pa.types.is_integer(column.type):
            columns.append(to_numpy(column.fill_null(0)))
        elif pa.types.is_floating(column.type):
            columns.append(_dense_ranks(to_numpy(column))[0])
        else:
            columns.append(
                to_numpy(pc.rank(column, tiebreaker="dense")).astype(np.int64)
            )
    return encode_rows(*columns)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def run_lengths(starts: np.ndarray, n_rows: int) -> np.ndarray:
    return np.diff(starts, append=n_rows)


def sort_into_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort rows by ``keys``, and each key's start offset after sorting."""
    codes = encode_rows(*keys)
    order = np.argsort(codes)
    return order, run_starts(codes[order])


def sum_by_key(
    keys: Sequence[np.ndarray], values: Iterable[np.ndarray]
) -> list[np.ndarray]:
    """Group by ``keys`` and sum ``values``, returning the sorted key columns and then the sums."""
    order, starts = sort_into_runs(*keys)
    sums = [np.add.reduceat(value[order], starts) for value in values]
    return [*(key[order[starts]] for key in keys), *sums]


def iter_run_aligned_slices(values: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of about ``target_size`` rows without splitting a run of equal ``values``."""
    starts = run_starts(values)
    boundaries = [*starts[run_starts(starts // target_size)], len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of ``starts`` and ``lengths``."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def hash_partition_ids(ids: np.ndarray, n_partitions: np.ndarray | int) -> np.ndarray:
    """Hash each id to a partition in ``[0, n_partitions)``, evenly and consistently across tasks."""
    hashes = ids.astype(np.uint64)
    hashes *= _GOLDEN_RATIO_BITS
    hashes >>= np.uint64(33)
    return hashes.astype(np.int32) % n_partitions


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each of ``values`` in ``value_set``, or -1 if it is not found."""
    return to_numpy(pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1))


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_numpy(pc.list_value_length(lists).fill_null(0))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a single NumPy array."""
    return to_numpy(pc.list_flatten(lists))


def _dense_ranks(values: np.ndarray) -> tuple[np.ndarray, int]:
    distinct, ranks = np.unique(values, return_inverse=True)
    return ranks, len(distinct)
