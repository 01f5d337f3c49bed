"""Base class for streaming jobs, providing a Parquet file source, checkpointing and backfills."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reeltone.settings import get_core_count
from reeltone.sources.filesystem import HadoopFolder
from reeltone.sources.store import OutputStore

BACKFILL_DELIVERIES = 3
# These jobs accept arbitrarily late data, so their state is unbounded and must be kept off-heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Consumes Parquet files from an input folder, by default ``inbox`` in the job's store.

    Files that must be read together (a delivery) should be moved in as one folder. The
    checkpoint is kept in the store alongside the outputs, so a new job on the same store
    resumes after the last committed batch. Spark may replay the last batch on restart, so
    :meth:`process` must be idempotent.
    """

    SCHEMA: ClassVar[str]

    def __init__(self, store: OutputStore, inbox: str | None = None):
        self.spark = store.spark
        self.store = store
        self.inbox = (
            store.folder / "inbox"
            if inbox is None
            else HadoopFolder(store.spark, inbox)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before :meth:`process`."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with Spark ``trigger`` options, such as ``processingTime="1 minute"``."""
        self.inbox.create()
        reader = self.spark.readStream.schema(self.SCHEMA).option(
            "recursiveFileLookup", True
        )
        writer = (
            self.prepare(reader.parquet(self.inbox.path))
            .writeStream.foreachBatch(self.process)
            .outputMode("update")
            .option("checkpointLocation", (self.store.folder / "checkpoint").path)
        )
        with _default_stream_config(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all files currently in the inbox, then stop."""
        self.start(availableNow=True).awaitTermination()

    def backfill(self, df: DataFrame, delivery: Column | None = None) -> None:
        """Replay a stored table through the stream, in ascending order of ``delivery``.

        If that integer column is omitted, the rows are hash-partitioned into a few deliveries.
        Each delivery is named by its content hash. One that is already in the inbox is skipped;
        one that has changed is resent in full, and the job ignores rows it has already processed.
        """
        row_hash = F.xxhash64(F.to_json(F.struct(*df.columns)))
        delivery = (
            F.pmod(row_hash, F.lit(BACKFILL_DELIVERIES))
            if delivery is None
            else delivery
        )
        deliveries_df = df.withColumn("delivery", delivery)
        staging_folder = self.inbox.new_temporary("_staged") / "deliveries"
        deliveries_df.write.partitionBy("delivery").parquet(staging_folder.path)
        staged_df = self.spark.read.schema(deliveries_df.schema).parquet(
            staging_folder.path
        )
        digests = (
            staged_df.groupBy("delivery")
            .agg(F.sum(row_hash.cast("decimal(38)")))
            .dropna()
        )
        query = self.start()
        try:
            for delivery_no, digest in sorted(digests.collect()):
                target = (
                    self.inbox / f"backfill-{delivery_no}-{int(digest) % 2**64:016x}"
                )
                if not target.exists():
                    (staging_folder / f"delivery={delivery_no}").publish_as(target)
                query.processAllAvailable()
        finally:
            query.stop()


@contextmanager
def _default_stream_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for any config keys the session has not set.

    A stream cannot coalesce its partitions at runtime, so it gets one state store per core.
    """
    defaults = STATE_STORE_CONFIG | {
        "spark.sql.shuffle.partitions": get_core_count(spark)
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
