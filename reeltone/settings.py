"""Tuning settings that control partitioning and task size.

Each is a regular Spark session config (``--conf spark.reeltone.hotKeyRows=500000``). They select
between equivalent plans and never change which rows are processed.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

MAX_TASKS_PER_CORE = 32
# Approximate ratio of in-memory size to the on-disk size that Spark uses for its estimates.
IN_MEMORY_EXPANSION = 6


@dataclass(frozen=True)
class IntSetting:
    """An integer session config with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: a key with more rows than this is split across multiple tasks.
HOT_KEY_ROWS = IntSetting("spark.reeltone.hotKeyRows", 100_000)
# Rows per tile side for pairwise comparisons within a group.
TILE_ROWS = IntSetting("spark.reeltone.tileRows", 2048)
# Target output rows per task, for stages whose output is much larger than their input.
TASK_ROWS = IntSetting("spark.reeltone.taskRows", 400_000)
# Number of values a task packs before a shuffle, or unpacks after one, per batch.
PACKED_VALUES = IntSetting("spark.reeltone.packedValues", 12_000_000)
# Maximum number of partial results combined in a single merge.
FAN_IN = IntSetting("spark.reeltone.fanIn", 64)
# Number of clusters each task merges locally in one round of exact Ward clustering.
MERGE_ROWS = IntSetting("spark.reeltone.mergeRows", 16_384)
# Number of retired (already merged) cluster ids buffered in memory before flushing to a table.
RETIRED_IDS = IntSetting("spark.reeltone.retiredIds", 256)


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in in-memory bytes; negative if broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    size, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)i?b?", threshold).groups()
    return IN_MEMORY_EXPANSION * int(size) * 1024 ** ["", *"kmgtp"].index(unit)


def get_max_partitions(spark: SparkSession) -> int:
    """Return the maximum number of partitions for a stage."""
    return max(
        MAX_TASKS_PER_CORE * get_core_count(spark), get_shuffle_partitions(spark)
    )


def estimate_partitions(spark: SparkSession, output_rows: float) -> int:
    """Estimate the partition count for a stage that will produce ``output_rows`` rows.

    Adaptive query execution sizes a stage by its input bytes, which yields too few partitions
    when the output is much larger than the input.
    """
    cores = get_core_count(spark)
    waves = max(1, math.ceil(output_rows / TASK_ROWS.get(spark) / cores))
    return min(waves * cores, get_max_partitions(spark))
