"""Folder operations on any Hadoop-compatible file system (HDFS, cloud storage, local)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopFolder:
        return HadoopFolder(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, with the scheme that other hosts and libraries need."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def numbers(self, prefix: str) -> list[int]:
        """Return N for each entry named ``<prefix>N``, sorted; empty if the folder is missing."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def create(self) -> None:
        if not self._system.mkdirs(self._path):
            raise OSError(f"could not create {self.path}")

    def new_temporary(self, prefix: str) -> HadoopFolder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.create()
        self._system.deleteOnExit(folder._path)
        return folder

    def publish_as(self, target: HadoopFolder) -> None:
        """Rename this folder to ``target``, so that readers see either all of its files or none."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")
