"""Materialize reused intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.files import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
REPORT_ROWS = 10_000

Store = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session that names none gets a temporary folder. Afterwards the context
    has a checkpoint folder too, which iterative model fitting needs to cut its lineage.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_folder = ManagedFolder(spark, f"file:{tempfile.gettempdir()}", "tillcast")
        temp_folder.remove_at_exit()
        folder = temp_folder.path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared scratch folder that is deleted when the application exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), prefix)
    folder.remove_at_exit()
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back to avoid recomputation."""
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, "rows"))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` for the duration of the `with` block and delete its files on exit."""
    with ManagedFolder(
        df.sparkSession, get_shared_folder(df.sparkSession), "rows"
    ) as folder:
        yield _write_and_reload(df, folder.path)


@contextmanager
def scratch_tables() -> Iterator[Store]:
    """Yield a function that materializes DataFrames for a multi-step job. All its files are deleted on exit."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(materialized(df))


def settle(report_df: DataFrame) -> DataFrame:
    """Materialize a report in driver memory, or in scratch storage if it exceeds `REPORT_ROWS` rows."""
    head = report_df.limit(REPORT_ROWS + 1).toArrow()
    if head.num_rows > REPORT_ROWS:
        return materialize(report_df)
    return report_df.sparkSession.createDataFrame(head, report_df.schema)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/data")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/data")
