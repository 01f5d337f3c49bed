"""Staging of vectors partitioned by batch, so each batch can be read without a full scan."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from itertools import islice

from pyspark.sql import DataFrame

from reeltone.operators.cluster.seeding import Seeds, TooFewVectorsError, sample_seeds
from reeltone.sources.scratch import create_scratch_folder

_PREFIX = "batch_no="


class StagedBatches:
    """A temporary Parquet copy of the vectors, partitioned by ``batch_no``.

    The source is scanned once, regardless of batch count or row order. There is no shuffle:
    each task writes one file per batch present in its input partition.
    """

    def __init__(self, vectors: DataFrame):
        self._folder = create_scratch_folder(vectors.sparkSession) / "batches"
        self._schema = vectors.schema
        vectors.write.partitionBy("batch_no").parquet(self._folder.path)

    def __iter__(self) -> Iterator[tuple[int, DataFrame]]:
        """Yield ``(batch_no, vectors)`` for each non-empty batch, in ascending order."""
        for batch_no in self._folder.numbers(_PREFIX):
            yield batch_no, self._read(f"{self._folder.path}/{_PREFIX}{batch_no}")

    def seeds(self, k: int) -> Seeds:
        """Run :func:`sample_seeds` on the first batch, or on all batches if it is too small."""
        for _, first_batch in islice(self, 1):
            with suppress(TooFewVectorsError):
                return sample_seeds(first_batch, k)
        return sample_seeds(self._read(self._folder.path), k)

    def _read(self, path: str) -> DataFrame:
        reader = self._folder.spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(path).select(*self._schema.names)
