"""Cleanup of shuffle files left on disk by a job's completed stages."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files upstream of a checkpoint.

    Does nothing if the session already sets this config.
    """
    is_unset = spark.conf.get(SHUFFLE_CLEANUP_CONFIG_KEY, None) is None
    if is_unset:
        spark.conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, True)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_CONFIG_KEY)
