"""Checkpointing and scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import gc
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltone.settings import get_core_count
from reeltone.sources.filesystem import HadoopFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Spark's default minimum size for a file split.
MIN_SPLIT_BYTES = 4 * 2**20


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring it on first use.

    On a cluster, ``spark.checkpoint.dir`` must point to shared storage. It is optional only in
    local mode, where it defaults to a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or _create_local_temp_folder(
            spark
        )
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> HadoopFolder:
    """Create a folder on shared storage that is deleted when the application exits."""
    return HadoopFolder(spark, get_checkpoint_folder(spark)).new_temporary("reeltone")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` eagerly and truncate their lineage with a reliable checkpoint."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, list]:
    """Like :func:`materialize`, but also return aggregate ``metrics`` observed in the same pass."""
    named_metrics = {f"measure_{i}": metric for i, metric in enumerate(metrics)}
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in named_metrics.items())
    )
    return materialize(observed_df), [observation.get[name] for name in named_metrics]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context; lost blocks are recomputed."""
    level = rows.storageLevel
    if level.useMemory or level.useDisk:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def release_unused_shuffles(spark: SparkSession) -> None:
    """Force garbage collection, since Spark cleans up unreferenced shuffles only after a GC."""
    gc.collect()
    spark._jvm.System.gc()


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition scanned ``rows`` only if the input is too small to be split across the cluster.

    Uses the optimizer's size estimate, so no Spark job is triggered.
    """
    cores = get_core_count(rows.sparkSession)
    n_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return rows if 2 * n_bytes > cores * MIN_SPLIT_BYTES else rows.repartition(cores)


def create_small_dataframe(
    spark: SparkSession, schema: StructType | str, *columns: Sequence
) -> DataFrame:
    """Create a single-partition DataFrame from small in-memory ``columns``, in ``schema`` order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    column_values = [list(column) for column in columns] or [[] for _ in schema]
    table = pa.table(column_values, schema=to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def _create_local_temp_folder(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return (
        HadoopFolder(spark, f"file://{tempfile.gettempdir()}")
        .new_temporary("reeltone")
        .path
    )
