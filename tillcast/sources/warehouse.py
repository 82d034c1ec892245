"""Parquet tables under one root folder. Concurrent writes to a table are supported only for appends.

New rows are written once to a staging folder, then committed by renaming whole folders. A failure before the
commit leaves the table unchanged. After a failure during the commit, readers see the new rows and the next
writer completes the renames. Superseded folders are moved under `retired` rather than deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    pmod,
    struct,
    translate,
    when,
    xxhash64,
    year,
)

from tillcast.functions.dates import utc_date
from tillcast.session import changed_settings
from tillcast.sources import files
from tillcast.sources.inputs import MAX_BYTES_PER_TRIGGER, stream_options
from tillcast.sources.key_filter import split_by_keys
from tillcast.sources.landing import Landing
from tillcast.sources.schemas import conform_to_schema, to_ddl, create_literal_df
from tillcast.sources.scratch import materialized, create_scratch_folder
from tillcast.sources.tables import BY_BUCKET, BY_DAY, BY_UPDATE, BY_YEAR, Table

# Default number of segment hash buckets. A merge rewrites at least one (year, bucket) partition, so a large
# warehouse should use enough buckets to keep each partition at around 1 GB.
DEFAULT_BUCKETS = 8

# A merge compacts the partitions it rewrites if their files average fewer rows than this.
SMALL_FILE_ROWS = 10_000

# Commit modes: overwrite the whole table, overwrite matching partitions, or append to them.
_REPLACE = "replace"
_MERGE = "merge"
_APPEND = "append"

# Marker files: `_READY` marks a fully staged write and is renamed to `_APPLIED` once another run commits it.
_READY, _APPLIED = "_READY", "_APPLIED"

_RENAME_THREADS = 16

# Maximum open file writers per task. Only above this limit does a task sort by partition, which may spill.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class RowCountError(RuntimeError):
    """Raised when the row count read back differs from the number of rows written."""


class DuplicateKeyError(ValueError):
    """Raised when a merge source contains duplicate keys, making the result ambiguous."""


class Warehouse:
    """Reads and writes the tables in `root/<layer>/<table>`. `buckets` only takes effect for a new warehouse."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        if buckets is not None and (
            buckets < 1 or self._fixed_buckets(buckets) != buckets
        ):
            raise ValueError(f"{self.root} cannot be given {buckets} buckets")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    @property
    def landing(self) -> Landing:
        """The default landing zone for incoming files."""
        return Landing(self.spark, f"{self.root}/landing")

    @cached_property
    def buckets(self) -> int:
        """The number of segment hash buckets. Fixed on first use because the partition layout depends on it."""
        return self._fixed_buckets(DEFAULT_BUCKETS)

    def bucket(self) -> Column:
        """Return the hash bucket expression for `segment_id`."""
        return pmod(xxhash64(col("segment_id").cast("bigint")), lit(self.buckets))

    def path(self, table: Table) -> str:
        """Return the table's storage path."""
        return f"{self.root}/{table.layer}/{table.name}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has been declared or written."""
        return bool(self._current_folders(table))

    def read(self, table: Table, optional: bool = False) -> DataFrame:
        """Read the table's current contents. If `optional` is set, a missing table reads as empty."""
        return self._rows_in(
            table,
            self._current_folders(table) or ([] if optional else [self.path(table)]),
        )

    def read_beside(
        self, table: Table, df: DataFrame, partition_cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the partitions that `df` maps to, without listing others. For writers only, as it runs recovery.

        If `partition_cols` is given, match on only those partition columns.
        """
        self.recover(table)
        return self._rows_in(
            table, self._stored(table, self._folders_of(table, df, partition_cols))
        )

    def read_near(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the same partitions as `read_beside`, filtering out most rows whose key is not in `df`."""
        return split_by_keys(self.read_beside(table, df), df, table.coarse_key)[0]

    def update_ids(self, table: Table) -> list[int]:
        """Return the micro-batch IDs stored in a streaming sink table, in ascending order."""
        return sorted(
            int(path.rsplit("=", 1)[1])
            for path in self._stored(table, [f"{BY_UPDATE}=*"])
        )

    def read_updates(
        self, table: Table, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given micro-batches (all by default), including the `update_id` column."""
        selected_ids = self.update_ids(table) if batch_ids is None else batch_ids
        schema = {**table.schema, BY_UPDATE: "bigint"}
        if not selected_ids:
            return create_literal_df(self.spark, schema, [])
        reader = self.spark.read.schema(to_ddl(schema)).option(
            "basePath", self.path(table)
        )
        return reader.parquet(
            *(f"{self.path(table)}/{BY_UPDATE}={batch_id}" for batch_id in selected_ids)
        )

    def stream(
        self, table: Table, max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER
    ) -> DataFrame:
        """Read an append-only table as a stream. The stream can start before the table has any rows."""
        files.make_folder(self.spark, self.path(table))
        reader = self.spark.readStream.schema(to_ddl(table.schema)).options(
            **stream_options(max_bytes_per_trigger)
        )
        return reader.parquet(self.path(table), recursiveFileLookup=True)

    def replace(self, table: Table, df: DataFrame, skip_rebalance: bool = False) -> int:
        """Overwrite the table with `df` after validating the staged row count, and return that count.

        Set `skip_rebalance` to avoid a shuffle when each task already holds rows for only a few partitions.
        """
        observation = Observation()
        output_df = self._arranged(table, df, skip_rebalance)
        with self._staged(table, _REPLACE) as staging_path:
            self._write(
                table,
                output_df.observe(observation, count("*").alias("rows")),
                staging_path,
            )
            expected_count = observation.get["rows"]
            actual_count = self._rows_in(table, [staging_path]).count()
            if actual_count != expected_count:
                raise RowCountError(
                    f"{table} would hold {actual_count} rows after writing {expected_count}"
                )
        return actual_count

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` atomically, creating the table if it is missing. Existing files are never modified."""
        with self._staged(table, _APPEND) as staging_path:
            self._write(table, self._arranged(table, df), staging_path)
            files.make_folder(self.spark, self.path(table))

    def write_update(self, table: Table, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, overwriting its partition so that retries are idempotent."""
        with self._staged(table, _MERGE) as staging_path:
            conform_to_schema(df, table.schema).write.parquet(
                f"{staging_path}/{BY_UPDATE}={batch_id}"
            )

    def write_updates(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the `update_id` partitions present in `df`."""
        with self._staged(table, _MERGE) as staging_path:
            self._write(
                table,
                conform_to_schema(df, {**table.schema, BY_UPDATE: "bigint"}),
                staging_path,
            )
            files.make_folder(self.spark, self.path(table))

    def merge(
        self, table: Table, df: DataFrame, delete_when: Column | None = None
    ) -> None:
        """Upsert `df` into the table by primary key.

        Rows that satisfy `delete_when` delete their match instead. A key must never change year or segment.
        Only partitions with changes are rewritten. `df` is evaluated several times, so materialize it
        first if it is expensive to compute.
        """
        duplicate = df.groupBy(*table.key).count().filter("count > 1").first()
        if duplicate:
            raise DuplicateKeyError(
                f"new rows for {table} repeat a key: {duplicate.asDict()}"
            )
        key_cols = list(table.key)
        row_struct = struct(*table.schema)
        is_upsert = lit(True) if delete_when is None else ~delete_when
        source_df = conform_to_schema(
            df.withColumn("stays", is_upsert), {**table.schema, "stays": "boolean"}
        )
        target_df = self.read_near(table, source_df).select(
            *key_cols, row_struct.alias("before")
        )
        changes_df = source_df.join(target_df, key_cols, "left").filter(
            ~col("before").eqNullSafe(when(col("stays"), row_struct))
        )
        upserts_df = source_df.filter("stays").drop("stays")
        self.rewrite(
            table,
            changes_df,
            lambda existing_df: existing_df.join(
                source_df, key_cols, "left_anti"
            ).unionByName(upserts_df),
        )

    def rewrite(
        self,
        table: Table,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions that `affected_df` maps to using `transform`, discarding output outside them.

        `transform` must process each key independently and modify only keys in `affected_df`. Most other rows
        bypass it and are copied without a shuffle, unless their files are small enough to need compaction.
        """
        self.recover(table)
        files.make_folder(self.spark, self.path(table))
        with materialized(
            affected_df.select(*table.coarse_key, self._folder(table).alias("folder"))
        ) as keys_df:
            partitions = [
                partition
                for (partition,) in keys_df.select("folder").distinct().collect()
            ]
            if not partitions:
                return
            existing_df = self._rows_in(table, self._stored(table, partitions))
            candidate_df, passthrough_df = split_by_keys(
                existing_df, keys_df, table.coarse_key
            )
            updated_df, _ = split_by_keys(
                transform(candidate_df).filter(self._folder(table).isin(partitions)),
                keys_df,
                table.coarse_key,
            )
            skip_rebalance = existing_df.count() >= SMALL_FILE_ROWS * len(
                existing_df.inputFiles()
            )
            output_df = self._arranged(table, updated_df).unionByName(
                self._arranged(table, passthrough_df, skip_rebalance)
            )
            with self._staged(table, _MERGE) as staging_path:
                self._write(table, output_df, staging_path)
                for empty_partition in set(partitions) - set(
                    self._folders_under(table, staging_path)
                ):
                    files.make_folder(self.spark, f"{staging_path}/{empty_partition}")

    def recover(self, table: Table) -> None:
        """Complete any interrupted commits for the table."""
        for staging_path in self._interrupted(table):
            self._switch_in(table, staging_path)
            files.move(
                self.spark, f"{staging_path}/{_READY}", f"{staging_path}/{_APPLIED}"
            )
            self._refresh_catalog(table)

    def database(self, layer: str) -> str:
        """Return a layer's database name, prefixed with the root folder's name, e.g. `retail_gold`."""
        return re.sub(
            r"[^a-z0-9]", "_", f"{self.root.rsplit('/', 1)[-1]}_{layer}".lower()
        )

    def sql_name(self, table: Table) -> str:
        """Return the table's qualified `database.table` name in the catalog."""
        return f"{self.database(table.layer)}.{table.name}"

    def declare_layer(self, layer: str) -> None:
        """Create the layer's database in the session catalog if it does not exist."""
        location = _to_sql_literal(f"{self.root}/{layer}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION {location}"
        )

    def declare(self, table: Table) -> None:
        """Register a table in its layer's existing database, creating it empty if missing. Existing data is kept."""
        files.make_folder(self.spark, self.path(table))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name(table)} ({to_ddl(table.schema)}) "
            f"USING parquet OPTIONS (recursiveFileLookup true) LOCATION {_to_sql_literal(self.path(table))}"
        )
        self._refresh_catalog(table)

    def _fixed_buckets(self, default: int) -> int:
        if markers := files.list_matching(self.spark, f"{self.root}/_BUCKETS_*"):
            return int(markers[0].rsplit("_", 1)[1])
        files.touch(self.spark, f"{self.root}/_BUCKETS_{default}")
        return default

    def _levels(self, table: Table) -> Mapping[str, Column]:
        """Map each partition column to its value expression. Rows with a null date go to partition `0`."""
        expr_builders = {
            BY_YEAR: lambda: year("ref_date"),
            BY_BUCKET: self.bucket,
            BY_DAY: lambda: translate(
                utc_date(col(table.event_time)).cast("string"), "+-", ""
            ),
        }
        return {
            name: coalesce(expr_builders[name]().cast("string"), lit("0"))
            for name in table.split
        }

    def _folder(
        self, table: Table, partition_cols: Sequence[str] | None = None
    ) -> Column:
        """Build a row's relative partition path. If `partition_cols` is given, other columns become wildcards."""
        path_parts = (
            concat(
                lit(f"{name}="),
                value if name in (partition_cols or table.split) else lit("*"),
            )
            for name, value in self._levels(table).items()
        )
        return concat_ws("/", *path_parts)

    def _folders_of(
        self, table: Table, df: DataFrame, partition_cols: Sequence[str] | None = None
    ) -> list[str]:
        """Collect the distinct partition paths of `df`. The result is bounded by the date range and bucket count."""
        return [
            partition
            for (partition,) in df.select(self._folder(table, partition_cols))
            .distinct()
            .collect()
        ]

    def _folders_under(self, table: Table, base_path: str) -> list[str]:
        pattern = "/".join([base_path, *(f"{name}=*" for name in table.split)])
        return [
            path.removeprefix(base_path).lstrip("/")
            for path in files.list_matching(self.spark, pattern)
        ]

    def _stored(self, table: Table, partitions: Sequence[str]) -> list[str]:
        return [
            path
            for partition in partitions
            for path in files.list_matching(
                self.spark, f"{self.path(table)}/{partition}"
            )
        ]

    def _current_folders(self, table: Table) -> list[str]:
        """Return the paths that hold the table's current data, including data staged by interrupted commits."""
        paths = files.list_matching(self.spark, self.path(table))
        for staging_path in self._interrupted(table):
            if pending_paths := files.list_matching(self.spark, f"{staging_path}/new"):
                if _get_staging_prefix(staging_path) == _REPLACE:
                    paths = []
                elif _get_staging_prefix(staging_path) == _MERGE:
                    existing, staged = (
                        set(self._folders_under(table, base_path))
                        for base_path in (self.path(table), *pending_paths)
                    )
                    paths = self._stored(table, sorted(existing - staged))
                paths += pending_paths
        return paths

    def _rows_in(self, table: Table, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, table.schema, [])
        return self.spark.read.schema(to_ddl(table.schema)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _arranged(
        self, table: Table, df: DataFrame, skip_rebalance: bool = False
    ) -> DataFrame:
        """Add partition columns and optionally rebalance so that each task does not write to every partition."""
        output_df = conform_to_schema(df, table.schema).withColumns(self._levels(table))
        return (
            output_df.hint("rebalance", *table.split)
            if table.split and not skip_rebalance
            else output_df
        )

    def _write(self, table: Table, df: DataFrame, path: str) -> None:
        with changed_settings(
            df.sparkSession, _CONCURRENT_WRITER_CONF if table.split else {}
        ):
            df.write.partitionBy(list(table.split)).parquet(path, compression="zstd")

    @contextmanager
    def _staged(self, table: Table, mode: str) -> Iterator[str]:
        """Yield a new staging path and commit its contents to the table if the block succeeds."""
        self.recover(table)
        staging_folder = files.ManagedFolder(
            self.spark, f"{self.root}/staging/{table}", mode
        )
        try:
            yield f"{staging_folder.path}/new"
        except Exception:
            staging_folder.remove()
            raise
        # An unpartitioned append is a single atomic rename, so it needs no recovery marker.
        if table.split or mode != _APPEND:
            files.touch(self.spark, f"{staging_folder.path}/{_READY}")
        self._switch_in(table, staging_folder.path)
        staging_folder.remove()
        self._refresh_catalog(table)

    def _interrupted(self, table: Table) -> list[str]:
        markers = files.list_matching(
            self.spark, f"{self.root}/staging/{table}/*/{_READY}"
        )
        return [marker.removesuffix(f"/{_READY}") for marker in markers]

    def _switch_in(self, table: Table, staging_path: str) -> None:
        """Move the remaining staged folders into the table. Calling this again resumes an interrupted commit."""
        commit_id = staging_path.rsplit("/", 1)[1]
        mode = _get_staging_prefix(staging_path)

        def commit_folder(folder: str) -> None:
            source = f"{staging_path}/new/{folder}"
            target = f"{self.path(table)}/{folder}"
            if mode == _APPEND:
                files.move(self.spark, source, f"{target}/{commit_id}")
            elif files.exists(self.spark, source):
                files.move(
                    self.spark,
                    target,
                    f"{self.root}/retired/{table}/{commit_id}/{folder}",
                )
                files.move(self.spark, source, target)

        with ThreadPoolExecutor(_RENAME_THREADS) as pool:
            list(
                pool.map(
                    commit_folder,
                    (
                        [""]
                        if mode == _REPLACE
                        else self._folders_under(table, f"{staging_path}/new")
                    ),
                )
            )

    def _refresh_catalog(self, table: Table) -> None:
        catalog = self.spark.catalog
        name = self.sql_name(table)
        if catalog.databaseExists(self.database(table.layer)) and catalog.tableExists(
            name
        ):
            catalog.refreshTable(name)


def _get_staging_prefix(staging_path: str) -> str:
    return staging_path.rsplit("/", 1)[1].split("_")[0]


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
