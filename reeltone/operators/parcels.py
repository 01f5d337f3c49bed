"""Pack many narrow numeric rows into a few compressed rows to reduce shuffle size.

Each shuffled row costs at least ten bytes, regardless of its content. To avoid that overhead,
rows are partitioned into *buckets* that each fit in task memory, and a task's rows for one bucket
are shuffled as a single row, a *parcel*, whose ``pieces`` array holds one compressed block per
column. The encoding is lossless.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltone import settings
from reeltone.functions.geometry import to_numpy
from reeltone.functions.runs import (
    encode_arrow_keys,
    list_lengths,
    encode_rows,
    run_starts,
    sum_by_key,
)

BUCKET_COLUMN = "_bucket"
PARCEL_SCHEMA = f"{BUCKET_COLUMN} int, pieces array<binary>"
# Extra values held in memory per row while sorting.
SORT_OVERHEAD_VALUES = 3
# Block header: row count, bytes per value, and flags for doubles, delta encoding and unsplit bytes.
_HEADER_FORMAT = "<IB???"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


@dataclass(frozen=True)
class Parcels:
    """A ``table`` of parcels, partitioned by bucket. If it is cached, it is shuffled only once."""

    table: DataFrame
    n_buckets: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], n_buckets: int) -> Parcels:
        """Pack non-null numeric rows, bucketed by the first of their integer ``keys``."""
        columns = rows.columns
        max_rows = max_rows_in_memory(rows.sparkSession, len(rows.columns) + 2)

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in coalesce_batches(batches, max_rows):
                order = np.argsort(
                    encode_rows(
                        *(to_numpy(chunk[key]) for key in (BUCKET_COLUMN, *keys))
                    )
                )
                buckets = to_numpy(chunk[BUCKET_COLUMN])[order]
                starts = run_starts(buckets)
                blocks = (
                    cut(to_numpy(chunk[name])[order], starts, name in keys)
                    for name in columns
                )
                yield build_parcel_batch(buckets[starts], blocks)

        bucketed = rows.withColumn(BUCKET_COLUMN, hash_bucket(keys[0], n_buckets))
        return cls.made_by(pack_batches, bucketed, n_buckets)

    @classmethod
    def made_by(
        cls, pack_batches: Callable, rows: DataFrame, n_buckets: int
    ) -> Parcels:
        """Pack each partition with ``pack_batches``, which should use :func:`build_parcel_batch`."""
        return cls(
            repartition_by_bucket(
                rows.mapInArrow(pack_batches, PARCEL_SCHEMA), n_buckets
            ),
            n_buckets,
        )

    def apply(
        self, func: Callable[..., Sequence], schema: StructType | str
    ) -> DataFrame:
        """Call ``func`` with each bucket's columns; it must return columns matching ``schema``."""
        output_schema = _arrow_schema(schema)

        def process_bucket(parcels: pa.Table) -> pa.Table:
            return pa.table(list(func(*_unpack(parcels))), output_schema.names).cast(
                output_schema
            )

        return self.table.groupBy(BUCKET_COLUMN).applyInArrow(process_bucket, schema)

    def meet(
        self, rows: PackedRows, func: Callable[..., Sequence], schema: StructType | str
    ) -> DataFrame:
        """Cogroup with ``rows`` and call ``func`` for each bucket present on both sides.

        Works like :meth:`apply`, with the bucket's unpacked ``rows`` as the first argument.
        """
        output_schema = _arrow_schema(schema)
        right_schema = rows.layout

        def process_bucket(left: pa.Table, right: pa.Table) -> pa.Table:
            if not (len(left) and len(right)):
                return output_schema.empty_table()
            columns = func(unpack_rows(right, right_schema), *_unpack(left))
            return pa.table(list(columns), output_schema.names).cast(output_schema)

        right_groups = rows.table.groupBy(BUCKET_COLUMN)
        return (
            self.table.groupBy(BUCKET_COLUMN)
            .cogroup(right_groups)
            .applyInArrow(process_bucket, schema)
        )


@dataclass(frozen=True)
class PackedRows:
    """A ``table`` of parcels for any Arrow schema (``layout``), including nulls and arrays."""

    table: DataFrame
    layout: pa.Schema

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        n_buckets: int,
        order: Sequence[str],
        delta_cols: Sequence[str],
        combiner: Callable[[pa.Table], pa.Table] = lambda chunk: chunk,
    ) -> PackedRows:
        """Pack ``rows``, which must already have a bucket column.

        Each chunk is sorted by bucket and ``order``, then passed to ``combiner``. ``delta_cols``
        are the columns to delta-encode: those whose values or array elements are mostly
        ascending after the sort.
        """
        schema = to_arrow_schema(rows.drop(BUCKET_COLUMN).schema.toNullable())
        max_values = settings.PACKED_VALUES.get(rows.sparkSession)

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in coalesce_batches(batches, max_values, _value_count):
                chunk = combiner(sort_rows(chunk, [BUCKET_COLUMN, *order]))
                buckets = to_numpy(chunk[BUCKET_COLUMN])
                blocks = []
                starts = run_starts(buckets)
                for field in schema:
                    column = chunk[field.name].combine_chunks().cast(field.type)
                    blocks += _serialize_column(
                        column, starts, field.name in delta_cols
                    )
                yield build_parcel_batch(buckets[starts], blocks)

        return cls(Parcels.made_by(pack_batches, rows, n_buckets).table, schema)


def unpack_rows(parcels: pa.Table, schema: pa.Schema) -> pa.Table:
    """Deserialize a non-empty table of :class:`PackedRows` parcels into rows."""
    blocks = zip(*parcels["pieces"].to_pylist(), strict=True)
    return pa.table(
        [_deserialize_column(blocks, field.type) for field in schema], schema.names
    )


def sort_rows(rows: pa.Table, order: Sequence[str]) -> pa.Table:
    return rows.take(np.argsort(encode_arrow_keys(rows, order)))


def grouped_sums(rows: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Sum all non-key columns by key. Nulls are unsupported; ``n_rows`` may be an estimate."""
    rows = rows.select(*keys, *rows.drop(*keys).columns)
    n_keys = len(keys)
    parcels = Parcels.of(
        rows, keys, choose_bucket_count(rows.sparkSession, n_rows, len(rows.columns))
    )
    return parcels.apply(
        lambda *columns: sum_by_key(columns[:n_keys], columns[n_keys:]), rows.schema
    )


def max_rows_in_memory(spark: SparkSession, values_per_row: int) -> int:
    """Return how many rows of the given width a task can hold in memory."""
    return max(1, settings.PACKED_VALUES.get(spark) // values_per_row)


def choose_bucket_count(spark: SparkSession, n_rows: float, values_per_row: int) -> int:
    """Return a multiple of the core count large enough for each bucket to fit in task memory."""
    cores = settings.get_core_count(spark)
    return cores * max(
        1, math.ceil(n_rows / max_rows_in_memory(spark, values_per_row) / cores)
    )


def hash_bucket(key: Column | str, n_buckets: int) -> Column:
    """Bucket ``key`` by hash range, so co-located keys stay close under any other bucket count."""
    key = F.col(key) if isinstance(key, str) else key
    key_hash = F.shiftrightunsigned(F.xxhash64(key.cast("bigint")), 33)
    return F.shiftright(key_hash * n_buckets, 31).cast("int")


def repartition_by_bucket(rows: DataFrame, n_buckets: int) -> DataFrame:
    """Repartition ``rows``, assigning buckets to partitions round-robin."""
    n_partitions = min(n_buckets, settings.get_max_partitions(rows.sparkSession))
    return rows.repartitionById(n_partitions, F.col(BUCKET_COLUMN))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    target_size: int,
    size_func: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.Table]:
    """Concatenate non-empty ``batches``, yielding a table whenever ``target_size`` is reached."""
    buffer, buffer_size = [], 0
    for batch in filter(size_func, batches):
        buffer.append(batch)
        buffer_size += size_func(batch)
        if buffer_size >= target_size:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def cut(
    values: np.ndarray, starts: np.ndarray, delta_encode: bool = False
) -> list[bytes]:
    """Split a column at the ``starts`` offsets and compress each slice into a block.

    Each byte plane is compressed separately (byte stream split), since the high bytes vary
    little. ``delta_encode`` stores differences, which are smaller for mostly ascending values.
    Doubles are left unsplit when that compresses better, as it does at low cardinality.
    """
    is_float = values.dtype.kind == "f"
    words = np.ascontiguousarray(values, "<f8" if is_float else "<i8").view("<u8")
    width = math.ceil(int(words.max(initial=0)).bit_length() / 8)
    if delta_encode:
        deltas = np.empty_like(words)
        np.subtract(words[1:], words[:-1], out=deltas[1:])
        valid_starts = starts[starts < len(words)]
        deltas[valid_starts] = words[valid_starts]
        words = deltas
    planes = [words.view(np.uint8)[byte::8].copy() for byte in range(width)]
    codec, blocks = pa.Codec("zstd"), []
    for start, end in pairwise([*starts.tolist(), len(words)]):
        split = b"".join(
            [codec.compress(plane[start:end], asbytes=True) for plane in planes]
        )
        unsplit = codec.compress(words[start:end], asbytes=True) if is_float else split
        is_unsplit = len(unsplit) < len(split)
        header = struct.pack(
            _HEADER_FORMAT, end - start, width, is_float, delta_encode, is_unsplit
        )
        blocks.append(header + (unsplit if is_unsplit else split))
    return blocks


def build_parcel_batch(
    buckets: np.ndarray, columns: Iterable[list[bytes]]
) -> pa.RecordBatch:
    """Build one parcel per bucket from ``columns`` split at bucket boundaries by :func:`cut`."""
    blocks = pa.array(list(zip(*columns, strict=True)), pa.list_(pa.binary()))
    return pa.record_batch(
        {BUCKET_COLUMN: pa.array(buckets, pa.int32()), "pieces": blocks}
    )


def _value_count(batch: pa.RecordBatch) -> int:
    return SORT_OVERHEAD_VALUES * len(batch) + batch.nbytes // 8


def _is_numeric_type(dtype: pa.DataType) -> bool:
    return (
        pa.types.is_integer(dtype)
        or pa.types.is_floating(dtype)
        or pa.types.is_boolean(dtype)
    )


def _serialize_column(
    column: pa.Array, starts: np.ndarray, delta_encode: bool
) -> list[list[bytes]]:
    """Encode null masks, list lengths and numbers with :func:`cut`; other types use Arrow IPC."""
    if not (_is_numeric_type(column.type) or pa.types.is_list(column.type)):
        batch = pa.record_batch({"value": column})
        bounds = pairwise([*starts, len(column)])
        return [[batch[start:end].serialize().to_pybytes() for start, end in bounds]]
    null_blocks = cut(to_numpy(column.is_null()), starts)
    if _is_numeric_type(column.type):
        values = to_numpy(column.fill_null(pa.scalar(0).cast(column.type)))
        return [
            null_blocks,
            cut(values, starts, delta_encode and values.dtype.kind == "i"),
        ]
    lengths = list_lengths(column)
    element_blocks = _serialize_column(
        column.flatten(), (np.cumsum(lengths) - lengths)[starts], delta_encode
    )
    return [null_blocks, cut(lengths, starts), *element_blocks]


def _deserialize_column(
    blocks: Iterator[Sequence[bytes]], dtype: pa.DataType
) -> pa.Array:
    if not (_is_numeric_type(dtype) or pa.types.is_list(dtype)):
        schema = pa.schema({"value": dtype})
        batches = (
            pa.ipc.read_record_batch(pa.py_buffer(block), schema)
            for block in next(blocks)
        )
        return pa.concat_arrays([batch["value"] for batch in batches])
    is_null = _joined(next(blocks)) > 0
    values = _joined(next(blocks))
    if _is_numeric_type(dtype):
        return pa.array(values, mask=is_null).cast(dtype)
    offsets = np.append(0, np.cumsum(values))
    elements = _deserialize_column(blocks, dtype.value_type)
    return pa.ListArray.from_arrays(offsets, elements, dtype, mask=pa.array(is_null))


def _unpack(parcels: pa.Table) -> list[np.ndarray]:
    return [
        _joined(blocks) for blocks in zip(*parcels["pieces"].to_pylist(), strict=True)
    ]


def _joined(blocks: Sequence[bytes]) -> np.ndarray:
    headers = [struct.unpack_from(_HEADER_FORMAT, block) for block in blocks]
    codec = pa.Codec("zstd")
    words = np.zeros(sum(header[0] for header in headers), "<u8")
    end = 0
    for block, (n_rows, width, is_float, is_delta, is_unsplit) in zip(
        blocks, headers, strict=True
    ):
        segment = words[end : end + n_rows]
        end = end + n_rows
        if is_unsplit:
            segment[:] = np.frombuffer(
                codec.decompress(block[_HEADER_BYTES:], segment.nbytes), "<u8"
            )
        elif width:
            planes = np.frombuffer(
                codec.decompress(block[_HEADER_BYTES:], width * n_rows), "u1"
            )
            for byte, plane in enumerate(planes.reshape(width, n_rows)):
                segment.view(np.uint8)[byte::8] = plane
        if is_delta:
            np.cumsum(segment, out=segment)
            segment &= np.uint64(256**width - 1)
    return words.view("<f8" if is_float else "<i8")


def _arrow_schema(schema: StructType | str) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
