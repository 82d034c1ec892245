"""Read the downloads folder: statistics archives named `<table id>*.zip`, and search-interest files."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillcast.domain import (
    CPI_TABLE_ID,
    FUEL_TABLE_ID,
    ONLINE_RETAIL_TABLE_ID,
    RETAIL_TABLE_ID,
)
from tillcast.functions.parsing import parse_number
from tillcast.sources import files, schemas
from tillcast.sources.archives import read_zipped_csv
from tillcast.sources.landing import (
    read_csv,
    build_segment_globs,
    with_segment,
    without_segment,
)

# Regex patterns for the publisher's column headers.
_COMMON_HEADERS = {
    "segment_id": "^SEGMENT_ID$",
    "ref_date": "^REF_DATE$",
    "geo": "^GEO$",
    "value": "^VALUE$",
}
_STATUS_HEADER = {"status": "^STATUS$"}
_CATEGORY_HEADER = {"naics_label": "NAICS"}
_CPI_HEADER = {"product": "^Products and product groups$"}
_FUEL_HEADER = {"product": "^Type of fuel$"}


@dataclass(frozen=True)
class Downloads:
    """Reader for a folder of downloaded source files.

    The publisher's files have no segment column. Either put each segment's files in a partition folder such as
    `segment_id=7`, or set `segment_id` for the top-level files. If it is unset, top-level files must include the
    column. A missing download raises `FileNotFoundError` unless `optional` is set.
    """

    spark: SparkSession
    folder: str
    segment_id: int | None = None
    optional: bool = False

    def retail(self) -> DataFrame:
        """Read store sales by category, unioned with online sales if those were downloaded."""
        stores_df = self._archives(
            RETAIL_TABLE_ID, _CATEGORY_HEADER | _STATUS_HEADER, self.optional
        )
        online_df = self._archives(
            ONLINE_RETAIL_TABLE_ID, _STATUS_HEADER, optional=True
        )
        return stores_df.unionByName(online_df, allowMissingColumns=True)

    def cpi(self) -> DataFrame:
        """Read the consumer price index by product group."""
        return self._archives(CPI_TABLE_ID, _CPI_HEADER, self.optional)

    def fuel(self) -> DataFrame:
        """Read fuel prices by city and fuel type."""
        return self._archives(FUEL_TABLE_ID, _FUEL_HEADER, self.optional)

    def trends(self) -> DataFrame:
        """Read search interest from `search_interest*.csv` files, with one column per keyword."""

        def read(pattern: str, file_schema: schemas.Schema) -> DataFrame:
            return read_csv(self.spark, pattern, file_schema, multiline=False)

        return self._all_segments(
            "search_interest*.csv", schemas.TREND_EXTRACT, read, self.optional
        )

    def _archives(
        self, table_id: str, extra_header_patterns: Mapping[str, str], optional: bool
    ) -> DataFrame:
        header_patterns = {**_COMMON_HEADERS, **extra_header_patterns}

        def read(pattern: str, file_schema: schemas.Schema) -> DataFrame:
            return read_zipped_csv(
                self.spark,
                pattern,
                {name: header_patterns[name] for name in file_schema},
            )

        schema = {**dict.fromkeys(header_patterns, "string"), "segment_id": "bigint"}
        df = self._all_segments(f"{table_id}*.zip", schema, read, optional)
        return df.withColumns(
            {"table_id": lit(table_id), "value": parse_number(col("value"))}
        )

    def _all_segments(
        self,
        file_glob: str,
        schema: schemas.Schema,
        read: Callable[[str, schemas.Schema], DataFrame],
        optional: bool,
    ) -> DataFrame:
        dfs = [
            schemas.conform_to_schema(
                with_segment(
                    read(pattern, without_segment(schema, segment)), segment, schema
                ),
                schema,
            )
            for pattern, segment in build_segment_globs(
                self.folder, file_glob, self.segment_id
            ).items()
            if files.has_matches(self.spark, pattern)
        ]
        if not dfs and not optional:
            raise FileNotFoundError(f"{self.folder} has no {file_glob}")
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else schemas.create_literal_df(self.spark, schema, [])
        )
