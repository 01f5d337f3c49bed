"""Helpers for passing texts to Arrow UDFs in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# A chunk ends with the text that pushes it past this size, so a task's working memory depends
# on the longest text rather than on the partition size.
CHUNK_BYTES = 2**19
# Several off-heap copies of each Arrow batch are held, in both the JVM and the Python worker.
BATCH_BYTES = 2**23
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[list[bytes]], list]


def to_utf8_bytes(text: Column | str) -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(text, F.lit(""))).cast("binary")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about :data:`BATCH_BYTES`, unless the session already sets a limit.

    The setting is left on the session because scans are evaluated lazily.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def chunk_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield ``texts`` in order, in chunks of about :data:`CHUNK_BYTES`, never splitting a text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)], strict=False):
        yield texts[start:end].to_pylist()


def map_texts(
    text: Column | str, result_type: str, kernel_factory: Callable[[], Kernel]
) -> Column:
    """Map each text to a value with an Arrow UDF, initializing the kernel once per task."""
    limit_arrow_batch_size(SparkSession.active())
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            if len(texts):
                yield pa.concat_arrays(
                    [
                        pa.array(kernel(chunk), arrow_type)
                        for chunk in chunk_texts(texts)
                    ]
                )

    # Marked nondeterministic so the optimizer does not duplicate the UDF in filters on its result.
    return F.arrow_udf(scan_texts, data_type).asNondeterministic()(to_utf8_bytes(text))
