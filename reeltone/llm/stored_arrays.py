"""Persist a fitted model's arrays as a single-row Parquet table on any Spark-writable path."""

from __future__ import annotations

import io

import numpy as np
from pyspark.sql import SparkSession

from reeltone.sources.scratch import create_small_dataframe


def save_arrays(spark: SparkSession, path: str, **arrays: np.ndarray) -> None:
    """Write named arrays to ``path``, which must not already exist."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    create_small_dataframe(spark, "npz binary", [buffer.getvalue()]).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    ((npz_bytes,),) = spark.read.parquet(path).collect()
    return dict(np.load(io.BytesIO(npz_bytes)))
