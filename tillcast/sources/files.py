"""File and folder operations on any Hadoop-compatible file system configured for Spark."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillcast.session import changed_settings


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so the catalog and all executors resolve it identically."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_matching(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob, sorted by path."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def read_matching(
    spark: SparkSession, pattern: str, read: Callable[[str], DataFrame]
) -> DataFrame:
    """Call `read` on a glob without listing its matches in Python. Raise `FileNotFoundError` if there are none."""
    # Cap listing parallelism; by default Spark launches one task per matched path just to list it.
    parallelism = str(spark.sparkContext.defaultParallelism)
    try:
        with changed_settings(
            spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            return read(pattern)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"nothing matches {pattern}") from error
        raise


def has_matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob matches anything, without fetching the paths into Python."""
    fs, hadoop_path = _resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder without overwriting, creating parent folders as needed. A missing source is a no-op."""
    fs, source_path = _resolve(spark, source)
    _, destination_path = _resolve(spark, destination)
    if fs.exists(source_path):
        fs.mkdirs(destination_path.getParent())
        if (
            fs.exists(destination_path) or not fs.rename(source_path, destination_path)
        ) and fs.exists(source_path):
            raise OSError(f"could not move {source} to {destination}")


class ManagedFolder:
    """A new, uniquely named folder, removed on request or on context exit. No other folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = qualify_path(spark, f"{parent}/{label}_{uuid.uuid4().hex}")
        self._system, self._target = _resolve(spark, self.path)
        self._system.mkdirs(self._target)

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        """Remove the folder now."""
        self._system.delete(self._target, True)

    def remove_at_exit(self) -> None:
        """Remove the folder when the application ends."""
        self._system.deleteOnExit(self._target)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
