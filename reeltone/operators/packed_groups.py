"""Keyed operations on large, narrow DataFrames, shuffled as compressed parcels.

The bucket count scales with the row count, which bounds the data per task and avoids external
sorts. Counting the rows takes an extra pass, so inputs should be cheap to scan twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructType

from reeltone.functions.geometry import to_numpy
from reeltone.functions.runs import encode_arrow_keys, run_starts
from reeltone.operators import parcels
from reeltone.operators.parcels import BUCKET_COLUMN, SORT_OVERHEAD_VALUES, PackedRows


def has_packable_columns(df: DataFrame) -> bool:
    """Return whether all columns have integer or floating-point types, which pack efficiently."""
    packable_types = IntegralType | FloatType | DoubleType
    return all(isinstance(field.dataType, packable_types) for field in df.schema)


def semi_join_on_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Left semi-join on a ``bigint`` key. The rows for each key value must fit in one task."""
    values_per_row = len(df.columns) + SORT_OVERHEAD_VALUES
    n_buckets = parcels.choose_bucket_count(
        df.sparkSession, df.count() + keys_df.count(), values_per_row
    )
    bucket = parcels.hash_bucket(key, n_buckets)
    left, right = (
        PackedRows.of(side.withColumn(BUCKET_COLUMN, bucket), n_buckets, order, order)
        for side, order in (
            (df, [key, *df.drop(key).columns[:1]]),
            (keys_df.select(key), [key]),
        )
    )
    left_schema = left.layout
    right_schema = right.layout

    def join_bucket(table: pa.Table, keys: pa.Table) -> pa.Table:
        if not (len(table) and len(keys)):
            return left_schema.empty_table()
        table = parcels.unpack_rows(table, left_schema)
        keys = parcels.unpack_rows(keys, right_schema)
        return table.filter(
            pc.is_in(table[key], keys[key].combine_chunks(), skip_nulls=True)
        )

    cogrouped = left.table.groupBy(BUCKET_COLUMN).cogroup(
        right.table.groupBy(BUCKET_COLUMN)
    )
    return cogrouped.applyInArrow(join_bucket, df.schema)


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType,
    combines: bool = False,
) -> DataFrame:
    """Call ``func`` with batches of complete groups, sorted by ``order``, and their start offsets.

    ``keys`` are compared with null-safe equality. If ``combines`` is set, ``func`` also runs on
    partial groups as a map-side combiner, so groups may be any size; otherwise each group must
    fit in one task.
    """
    values_per_row, order = len(df.columns) + SORT_OVERHEAD_VALUES, [*keys, *order]
    n_buckets = parcels.choose_bucket_count(df.sparkSession, df.count(), values_per_row)

    def process_groups(table: pa.Table) -> pa.Table:
        return func(table, run_starts(encode_arrow_keys(table, keys)))

    bucketed = df.withColumn(
        BUCKET_COLUMN, parcels.hash_bucket(F.xxhash64(*keys), n_buckets)
    )
    if combines:
        packed = PackedRows.of(bucketed, n_buckets, order, keys, process_groups)
    else:
        packed = PackedRows.of(bucketed, n_buckets, order, order)
    input_schema = packed.layout
    output_schema = to_arrow_schema(schema)

    def process_bucket(bucket: pa.Table) -> pa.Table:
        return process_groups(
            parcels.sort_rows(parcels.unpack_rows(bucket, input_schema), order)
        ).cast(output_schema)

    return packed.table.groupBy(BUCKET_COLUMN).applyInArrow(process_bucket, schema)


def max_and_sum_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Aggregate by key, taking the lexicographic max of the ``order`` columns and summing the rest.

    The summed columns must be non-null ``bigint``.
    """
    sum_cols = df.drop(*keys, *order).columns

    def aggregate_groups(table: pa.Table, starts: np.ndarray) -> pa.Table:
        last_rows = table.take(np.append(starts[1:], len(table)) - 1)
        sums = {
            name: np.add.reduceat(to_numpy(table[name]), starts) for name in sum_cols
        }
        return pa.table(
            {name: sums.get(name, last_rows[name]) for name in table.column_names}
        )

    return apply_to_groups(df, keys, order, aggregate_groups, df.schema, combines=True)
