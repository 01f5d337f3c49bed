"""Incremental per-key aggregates for a stream, at a cost that does not grow with stream length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.scratch import cached
from reeltone.sources.store import OutputStore

BATCHES_PER_SNAPSHOT = 8


class RunningTotals:
    """A table keyed by its first column. Other columns are summed unless overridden in ``merges``.

    Each batch writes a delta with only the keys it updated. Deltas are periodically compacted
    into a snapshot, so a read needs only the latest snapshot and the deltas written after it.
    """

    def __init__(
        self,
        store: OutputStore,
        name: str,
        schema: str,
        **merges: Callable[[str], Column],
    ):
        self._key, *self._values = StructType.fromDDL(schema).names
        self._merges = merges
        self._changes = store.table(name, f"{schema}, batch_id bigint")
        self._snapshots = store.table(f"{name}_snapshots", self._changes.schema)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Merge ``df`` into the totals from before this batch, so that replays are idempotent."""
        with cached(self._merged(df)) as batch_totals:
            key_lookup = SkewAwareLookup.stored(batch_totals, self._key)
            previous_totals = self._latest(
                key_lookup.attach(self._stored(batch_id), "left_semi")
            )
            totals = self._merged(
                previous_totals.drop("batch_id").unionByName(batch_totals)
            )
            self._changes.write(
                totals.withColumn("batch_id", F.lit(batch_id)), batch_id
            )
        if (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0:
            self._snapshots.write(self._latest(self._stored(batch_id + 1)), batch_id)

    def read(self) -> DataFrame:
        return self._latest(self._stored()).drop("batch_id")

    def _stored(self, before_batch_id: int | None = None) -> DataFrame:
        snapshot_ids = self._snapshots.versions(before_batch_id)[-1:]
        delta_ids = [
            batch
            for batch in self._changes.versions(before_batch_id)
            if [batch] > snapshot_ids
        ]
        return self._snapshots.read_all(snapshot_ids).unionByName(
            self._changes.read_all(delta_ids)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.max_by(name, "batch_id").alias(name)
            for name in (*self._values, "batch_id")
        )
        return df.groupBy(self._key).agg(*agg_exprs)

    def _merged(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            self._merges.get(name, F.sum)(name).alias(name) for name in self._values
        )
        return df.groupBy(self._key).agg(*agg_exprs)
