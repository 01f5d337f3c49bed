"""Fixed-point embeddings, whose integer statistics are exact and reproducible across runs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.functions.geometry import to_numpy

INT64_MAX = 2**63 - 1
HALF_BITS = 32


def quantize(vector: Column, scale: int, offset: int) -> Column:
    """Map each element c to ``floor(scale * c) + offset``; null if null, non-finite or too big."""
    limit = float(INT64_MAX - abs(offset)) / scale

    def quantize_element(value: Column) -> Column:
        return F.when(
            F.abs(value) < limit, F.try_add(F.floor(value * scale), F.lit(offset))
        )

    return F.transform(vector.cast("array<double>"), quantize_element)


def column_sums(df: DataFrame, column: str) -> list[int]:
    """Return the exact element-wise sum of equal-length integer vectors, without overflow."""

    def sum_halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            high, low = (
                half.sum(axis=0) for half in np.divmod(to_numpy(batch[0]), 2**HALF_BITS)
            )
            yield pa.record_batch(
                {"dim": np.arange(len(low)), "high": high, "low": low}
            )

    partial_sums_df = df.select(column).mapInArrow(
        sum_halves, "dim bigint, high bigint, low bigint"
    )
    high, low = (F.sum(F.col(name).cast("decimal(38, 0)")) for name in ("high", "low"))
    sums = sorted(partial_sums_df.groupBy("dim").agg(high, low).collect())
    return [(int(high) << HALF_BITS) + int(low) for _, high, low in sums]


def scaled_deviation(column: str, n: int, sums: Sequence[int]) -> Column:
    """Return the exact sum of ``(n * x - sum) ** 2`` over a vector x, or null on int64 overflow."""
    quotients = np.array([total // n for total in sums], np.int64)
    remainders = np.array([total % n for total in sums], np.int64)

    def compute_deviation(vectors: pa.Array) -> pa.Array:
        values = to_numpy(vectors).reshape(len(vectors), len(quotients))
        offsets = values - quotients
        exact = ((n * offsets - remainders) ** 2).sum(axis=1)
        # Integers overflow silently, so detect it by computing the same sum in floating point.
        approx = ((n * offsets.astype(float) - remainders) ** 2).sum(axis=1)
        has_overflow = ((offsets < 0) != (values < quotients)).any(axis=1)
        return pa.array(exact, mask=has_overflow | (np.abs(approx - exact) > INT64_MAX))

    return F.arrow_udf(compute_deviation, "bigint").asNondeterministic()(column)
