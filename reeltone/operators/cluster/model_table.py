"""Small in-memory tables of model state, and the tree aggregation that builds them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, fields
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltone import settings
from reeltone.functions.geometry import to_arrow, to_numpy

# Cap the tasks per core in an aggregation to bound the number of partial results.
TASKS_PER_CORE = 4
MAX_COLLECTED_ROWS = 50_000


@dataclass(frozen=True)
class ModelTable:
    """A table with a few rows per cluster, stored as one NumPy array per column of ``SCHEMA``."""

    SCHEMA: ClassVar[str]

    def __len__(self) -> int:
        return len(self._columns()[0])

    def take(self, indices: np.ndarray) -> Self:
        """Select rows by index array or boolean mask."""
        return type(self)(*(column[indices] for column in self._columns()))

    @classmethod
    def empty(cls) -> Self:
        return cls(*(np.empty(0, dtype=np.int32) for _ in fields(cls)))

    @classmethod
    def concat(cls, tables: Iterable[Self]) -> Self:
        non_empty = [table._columns() for table in tables if len(table)]
        return (
            cls(*map(np.concatenate, zip(*non_empty, strict=True)))
            if non_empty
            else cls.empty()
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> Self:
        """Collect a small DataFrame to the driver."""
        return cls._from_arrow(
            df.select(*(field.name for field in fields(cls))).toArrow()
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = StructType.fromDDL(self.SCHEMA)
        table = pa.Table.from_batches([self._to_arrow(to_arrow_schema(schema))])
        return spark.createDataFrame(table, schema).coalesce(1)

    @classmethod
    def aggregate(
        cls,
        df: DataFrame,
        map_batch: Callable[..., Self],
        reduce: Callable[[Self], Self],
        model_rows: int = 1,
    ) -> Self:
        """Aggregate a DataFrame of any size into one small table without shuffling the input rows.

        ``map_batch`` converts the columns of an Arrow batch to a table, and ``reduce`` combines any
        concatenation of such tables back down to model size. Each task emits a single partial
        result, so uneven cluster sizes cause no skew. Partial results are tree-reduced through
        shuffles until few enough remain to collect. Set ``model_rows`` if the table has more than
        a few hundred rows, so that the fan-in is limited accordingly.
        """
        schema = StructType.fromDDL(cls.SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def make_reducer(read_batch: Callable[[pa.RecordBatch], Self]) -> Callable:
            def reduce_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                result = cls.empty()
                for batch in filter(len, batches):
                    result = reduce(cls.concat([result, reduce(read_batch(batch))]))
                if len(result):
                    yield result._to_arrow(arrow_schema)

            return reduce_partition

        input_reducer = make_reducer(
            lambda batch: map_batch(*map(to_numpy, batch.columns))
        )
        n_partitions = TASKS_PER_CORE * settings.get_core_count(df.sparkSession)
        partials = df.coalesce(n_partitions).mapInArrow(input_reducer, schema)
        max_partials = max(2, MAX_COLLECTED_ROWS // max(1, model_rows))
        fan_in = min(settings.FAN_IN.get(df.sparkSession), max_partials)
        while n_partitions > fan_in:
            n_partitions = math.ceil(n_partitions / fan_in)
            partials = partials.repartition(n_partitions).mapInArrow(
                make_reducer(cls._from_arrow), schema
            )
        return reduce(cls._from_arrow(partials.toArrow()))

    def _columns(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    @classmethod
    def _from_arrow(cls, table: pa.Table | pa.RecordBatch) -> Self:
        return cls(*map(to_numpy, table.columns)) if len(table) else cls.empty()

    def _to_arrow(self, schema: pa.Schema) -> pa.RecordBatch:
        if not len(self):
            return pa.RecordBatch.from_pylist([], schema)
        return pa.record_batch(list(map(to_arrow, self._columns())), schema.names).cast(
            schema
        )
