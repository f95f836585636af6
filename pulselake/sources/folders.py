"""Directory utilities for any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Folder:
    """A handle to a directory that may not exist yet. It never modifies or deletes existing files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(str(path))
        self._file_system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._root)

    def names(self) -> list[str]:
        """List the names of direct children, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def names_starting(self, prefix: str) -> list[str]:
        """List the names of direct children that start with ``prefix``, including hidden ones."""
        statuses = self._file_system.globStatus(self._to_path(self._root, f"{prefix}*"))
        return [status.getPath().getName() for status in statuses or []]

    def any_file_in(self, subdir: str) -> str | None:
        """Return the relative path of an arbitrary file in ``subdir``, or ``None`` if it is empty."""
        files = self._file_system.listStatusIterator(self._to_path(self._root, subdir))
        return (
            f"{subdir}/{files.next().getPath().getName()}" if files.hasNext() else None
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file if it does not already exist."""
        self._file_system.createNewFile(self._to_path(self._root, name))

    def __contains__(self, relative_path: str) -> bool:
        return self._file_system.exists(self._to_path(self._root, relative_path))


def read_partitions(
    spark: SparkSession, root: str, partition_paths: Sequence[str], schema: str
) -> DataFrame:
    """Read the given partitions of the Parquet dataset at ``root`` without listing the others."""
    if partition_paths:
        return (
            spark.read.schema(schema).option("basePath", root).parquet(*partition_paths)
        )
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(0).select(*null_columns).limit(0)


def unique_attempt_options() -> dict[str, int]:
    """Return options that give a single write its own attempt ID.

    By default, all writes share attempt 0 and would commit completed task output left by a killed write.
    """
    return {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
