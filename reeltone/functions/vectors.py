"""Column expressions for ``array<double>`` feature vectors."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reeltone.functions.geometry import to_arrow, to_numpy


def is_finite(features: Column) -> Column:
    """Check whether a vector is non-null and has no null, NaN or infinite elements."""
    # array_contains returns null if there is no match and the array contains a null, and Spark
    # orders NaN above infinity.
    below_infinity = (F.size(features) == 0) | (F.array_max(features) < math.inf)
    return F.coalesce(
        ~F.array_contains(features, -math.inf) & below_infinity, F.lit(False)
    )


def is_valid_vector(features: Column, dims: int) -> Column:
    """Check whether a vector has exactly ``dims`` elements, all finite."""
    return (F.size(features) == dims) & is_finite(features)


def without_positions(features: Column, positions: Iterable[int]) -> Column:
    """Drop the elements at the given 0-based positions from a vector."""
    slices, start = [], 0
    for position in sorted(set(positions)):
        if position > start:
            slices.append(F.slice(features, start + 1, position - start))
        start = position + 1
    return F.concat(*slices, F.slice(features, start + 1, F.size(features)))


def apply_numpy_udf(func: Callable, result_type: str, *columns: Column | str) -> Column:
    """Apply ``func`` as an Arrow UDF to NumPy views of each batch of ``columns``.

    ``func`` returns one array, or a tuple of arrays for a struct. The UDF is marked
    nondeterministic so that the optimizer cannot duplicate it or move it ahead of the filters
    that guard it.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate_batch(*batch: pa.Array) -> pa.Array:
        result = func(*map(to_numpy, batch))
        if not isinstance(result, tuple):
            return to_arrow(result).cast(arrow_type)
        fields = list(arrow_type)
        arrays = [
            to_arrow(array).cast(field.type)
            for array, field in zip(result, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    return F.arrow_udf(evaluate_batch, spark_type).asNondeterministic()(*columns)
