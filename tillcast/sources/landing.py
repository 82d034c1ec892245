"""I/O for CSV files with headers, and the landing folder that collectors write to and loaders read from.

Each feed delivery is named `<feed>*.csv` and may be a single file or a folder of part files. Deliveries
without a segment column go in a partition folder such as `segment_id=7`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, lit, regexp_extract

from tillcast.sources import files, schemas
from tillcast.sources.inputs import MAX_BYTES_PER_TRIGGER, stream_options

FEED_SCHEMAS = {
    "retail": schemas.BRONZE_RETAIL,
    "cpi": schemas.CPI,
    "fuel": schemas.SIGNAL,
    "trends": schemas.SIGNAL,
}

# Files that may contain quoted line breaks are not splittable, so keep them small.
ROWS_PER_FILE = 500_000

# Files above this size are worth scanning to check whether they are splittable.
LARGE_FILE_BYTES = 128 * 2**20

# RFC 4180 quoting, preserving whitespace in every field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_COMPLETE_ROW_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a new folder of CSV files with headers and UTC timestamps."""
    options = {
        **_CSV_OPTIONS,
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "maxRecordsPerFile": ROWS_PER_FILE,
    }
    df.write.options(**options).csv(path, compression=compression)


def read_csv(
    spark: SparkSession,
    pattern: str,
    schema: schemas.Schema,
    multiline: bool = True,
    large: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Read the CSV files and folders that match a glob, adding each row's source `path`.

    The read fails if nothing matches or a header differs from the schema. With `multiline`, files over `large`
    bytes are first scanned in parallel for quoted line breaks. Those with none are also parsed in parallel; the
    rest are parsed by one task each and then rebalanced.
    """
    path = col("_metadata.file_path")
    is_large = col("_metadata.file_size") > large

    def read_files(is_multiline: bool, file_filter: Column) -> DataFrame:
        reader = spark.read.schema(schemas.to_ddl(schema)).options(
            **_read_options(is_multiline)
        )
        return (
            files.read_matching(spark, pattern, reader.csv)
            .filter(file_filter)
            .select(*schema, path.alias("path"))
        )

    if not multiline:
        return read_files(False, lit(True))
    lines_df = files.read_matching(
        spark, pattern, partial(spark.read.text, recursiveFileLookup=True)
    ).filter(is_large)
    can_split = dict(
        lines_df.groupBy(path)
        .agg(bool_and(col("value").rlike(_COMPLETE_ROW_PATTERN)))
        .collect()
    )
    dfs = [read_files(True, ~is_large)]
    if splittable_paths := [
        file_path for file_path in can_split if can_split[file_path]
    ]:
        dfs.append(read_files(False, path.isin(splittable_paths)))
    if multiline_paths := [
        file_path for file_path in can_split if not can_split[file_path]
    ]:
        dfs.append(read_files(True, path.isin(multiline_paths)).hint("rebalance"))
    return reduce(DataFrame.union, dfs)


def build_segment_globs(
    folder: str, file_glob: str, segment_id: int | None
) -> dict[str, Column | None]:
    """Map the top-level and partitioned globs for `file_glob` to their segment ID expressions.

    Top-level files use `segment_id`, or None if they have their own segment column. Partitioned files use the
    segment ID in their `path`.
    """
    return {
        f"{folder}/{file_glob}": (
            None if segment_id is None else lit(segment_id).cast("bigint")
        ),
        f"{folder}/segment_id=*/{file_glob}": regexp_extract(
            "path", r".*/segment_id=([^/]*)/", 1
        ).cast("bigint"),
    }


def without_segment(schema: schemas.Schema, segment: Column | None) -> schemas.Schema:
    """Return `schema` without `segment_id` if a `segment` expression is given, otherwise the full schema."""
    return {
        name: data_type
        for name, data_type in schema.items()
        if segment is None or name != "segment_id"
    }


def with_segment(
    df: DataFrame, segment: Column | None, schema: schemas.Schema
) -> DataFrame:
    """Restore `segment_id` if `without_segment` omitted it, and select the columns of `schema`."""
    return (df if segment is None else df.withColumn("segment_id", segment)).select(
        *schema
    )


@dataclass(frozen=True)
class Landing:
    """Reader and writer for the landing folder.

    If `segment_id` is set, top-level files belong to that segment and have no segment column.

    Set `multiline` to False if no field ever contains a line break. Large files are then split across tasks
    without a pre-scan, including in streaming reads. A `compression` codec such as `gzip` applies to the part
    files of new deliveries; both compressed and uncompressed files can be read.
    """

    spark: SparkSession
    folder: str
    multiline: bool = True
    segment_id: int | None = None
    compression: str | None = None

    def deliver(self, feed: str, df: DataFrame, label: str) -> DataFrame:
        """Atomically write `df` as a new delivery and return the rows read back from it."""
        if self.segment_id is not None:
            raise ValueError(
                "deliveries have a segment column, so they cannot go to the folder of one segment"
            )
        path = self._delivery(feed, label)
        if self.has_delivery(feed, label):
            raise FileExistsError(f"{path} has landed already")
        with files.ManagedFolder(
            self.spark, self.folder, "_arriving"
        ) as staging_folder:
            write_csv(
                df.select(*FEED_SCHEMAS[feed]),
                f"{staging_folder.path}/rows",
                self.compression,
            )
            files.move(self.spark, f"{staging_folder.path}/rows", path)
        return (
            self.spark.read.schema(schemas.to_ddl(FEED_SCHEMAS[feed]))
            .options(**_read_options(self.multiline))
            .csv(path)
        )

    def has_delivery(self, feed: str, label: str) -> bool:
        """Return whether a delivery with this label exists."""
        return files.exists(self.spark, self._delivery(feed, label))

    def read(
        self, feed: str, optional: bool = False, label: str | None = None
    ) -> DataFrame:
        """Read a whole feed, or one delivery, as raw strings. Raise if no files match, unless `optional` is set."""
        schema = schemas.to_landing_schema(FEED_SCHEMAS[feed])
        file_glob = f"{feed}*.csv" if label is None else f"{feed}_{label}.csv"
        dfs = []
        for pattern, segment in build_segment_globs(
            self.folder, file_glob, self.segment_id
        ).items():
            if files.has_matches(self.spark, pattern):
                raw_df = read_csv(
                    self.spark,
                    pattern,
                    without_segment(schema, segment),
                    self.multiline,
                )
                dfs.append(with_segment(raw_df, segment, schema))
        if not dfs and not optional:
            raise FileNotFoundError(f"no {file_glob} has landed in {self.folder}")
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else schemas.create_literal_df(self.spark, schema, [])
        )

    def stream(
        self, feed: str, max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER
    ) -> DataFrame:
        """Stream a feed's rows as raw strings as its files arrive."""
        schema = schemas.to_landing_schema(FEED_SCHEMAS[feed])
        options = _read_options(self.multiline) | stream_options(max_bytes_per_trigger)
        dfs = []
        for pattern, segment in build_segment_globs(
            self.folder, f"{feed}*.csv", self.segment_id
        ).items():
            reader = self.spark.readStream.schema(
                schemas.to_ddl(without_segment(schema, segment))
            ).options(**options)
            raw_df = reader.csv(pattern).withColumn("path", col("_metadata.file_path"))
            dfs.append(with_segment(raw_df, segment, schema))
        return reduce(DataFrame.union, dfs)

    def _delivery(self, feed: str, label: str) -> str:
        return f"{self.folder}/{feed}_{label}.csv"


def _read_options(multiline: bool) -> dict:
    # Recursive file lookup also disables partition discovery, so folder names do not become columns.
    return {
        **_CSV_OPTIONS,
        "multiLine": multiline,
        "enforceSchema": False,
        "recursiveFileLookup": True,
    }
