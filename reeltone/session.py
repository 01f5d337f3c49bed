"""SparkSession setup for the command-line jobs. Library functions use the caller's session."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_or_create_session(enable_ui: bool = False) -> SparkSession:
    """Return the active session, or create one that cleans up unreferenced checkpoints."""
    return (
        SparkSession.builder.appName("reeltone")
        .config("spark.ui.enabled", enable_ui)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
        .getOrCreate()
    )
