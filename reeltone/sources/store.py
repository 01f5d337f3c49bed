"""Versioned output tables that are replaced or appended to without overwriting any files.

A table is a folder of ``version=N`` subfolders. Each is written under a hidden name and then
renamed, so a job that fails midway leaves every earlier version readable. A table is used either
as snapshots, where the latest version supersedes the others (:meth:`VersionedTable.read`), or as
an append-only log (:meth:`VersionedTable.read_all`). Concurrent writers are not supported.
Expiring old versions is left to the owner of the folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reeltone.sources.filesystem import HadoopFolder
from reeltone.sources.scratch import create_scratch_folder, create_small_dataframe
from reeltone.sources.tables import conform_to_schema

_VERSION_PREFIX = "version="


class VersionedTable:
    """An output table stored as numbered versions.

    With a declared ``schema``, rows are conformed to it on write, and the table reads as
    empty until its first version is committed.
    """

    def __init__(
        self,
        folder: HadoopFolder,
        schema: str | None = None,
        file_format: str = "parquet",
    ):
        self.folder = folder
        self.schema = schema
        self.file_format = file_format

    def versions(self, before: int | None = None) -> list[int]:
        """Return committed versions in ascending order, optionally only those below ``before``."""
        all_versions = self.folder.numbers(_VERSION_PREFIX)
        return [
            version for version in all_versions if before is None or version < before
        ]

    def exists(self) -> bool:
        return bool(self.versions())

    def latest(self) -> int | None:
        """Return the latest committed version, or None if the table was never written."""
        return max(self.versions(), default=None)

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Commit ``df`` as ``version`` (by default the next) and return the stored data.

        An existing version is left unchanged, so retrying a write to it is idempotent.
        """
        df = conform_to_schema(df, self.schema) if self.schema else df
        target = self._version_folder(
            self.next_version() if version is None else version
        )
        if not target.exists():
            staging_folder = self.folder / f"_pending-{uuid.uuid4().hex}"
            df.write.format(self.file_format).save(staging_folder.path)
            staging_folder.publish_as(target)
        return self.folder.spark.read.load(target.path, self.file_format, df.schema)

    def read(self, version: int | None = None) -> DataFrame:
        """Read one version, by default the latest."""
        return self.read_all(self.versions()[-1:] if version is None else [version])

    def read_all(self, versions: list[int] | None = None) -> DataFrame:
        """Read the union of the given versions, by default all of them."""
        versions = self.versions() if versions is None else versions
        if not versions:
            if not self.schema:
                raise FileNotFoundError(f"no finished version in {self.folder.path}")
            return create_small_dataframe(self.folder.spark, self.schema)
        paths = [self._version_folder(version).path for version in versions]
        return self.folder.spark.read.load(paths, self.file_format, self.schema)

    def _version_folder(self, version: int) -> HadoopFolder:
        return self.folder / f"{_VERSION_PREFIX}{version}"


class OutputStore:
    """A job's output folder. Defaults to a scratch folder that is deleted on application exit."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = (
            create_scratch_folder(spark) if path is None else HadoopFolder(spark, path)
        )

    def table(
        self, name: str, schema: str | None = None, file_format: str = "parquet"
    ) -> VersionedTable:
        return VersionedTable(self.folder / name, schema, file_format)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the next version of table ``name`` and return the stored data."""
        return self.table(name).write(df)
