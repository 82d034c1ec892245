"""Read downloaded ZIP archives that each contain one data CSV and its metadata.

Spark has no ZIP reader, so tasks extract the archives in parallel. Spark reads the raw bytes in small chunks,
which supports archives of any size on any storage it can access. One task decompresses a member into blocks
of complete rows and many tasks parse the blocks, so neither the member nor its archive has to fit in memory.
"""

from __future__ import annotations

import csv
import re
import struct
import sys
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.csv as arrow_csv
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id

from tillcast.session import get_shuffle_partitions
from tillcast.sources import files

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target size of each CSV block to parse. A block grows as needed to fit a longer row.
BLOCK_BYTES = 8 * 2**20

# ZIP format constants: signatures, local file header layout, compression methods and the data descriptor flag.
_MEMBER, _TRAILER = b"PK\x03\x04", b"PK\x07\x08"
_LOCAL_HEADER_FORMAT = "<2xHH4xII4xHH"
_STORED, _DEFLATED = 0, 8
_DATA_DESCRIPTOR_FLAG = 0x08
_ZIP64_EXTRA_ID = 1

_READ_BYTES = 2**16

# A block's `text` is a standalone CSV with a header, and `wanted` lists the columns to read from it.
# The text is compressed for the shuffle; `size` is its uncompressed length in bytes.
_BLOCK_SCHEMA = "path string, number long, wanted array<string>, size long, text binary"
_CODEC = "lz4"


def read_zipped_csv(
    spark: SparkSession,
    pattern: str,
    header_patterns: Mapping[str, str],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read all archives matching a glob as string columns, adding each row's source `path`. Empty fields become null.

    `header_patterns` maps each output column to a regex; the first CSV column whose header contains a match is
    used. The read fails if an archive lacks a matching column, has no data member, or is corrupt.
    """
    # The text reader splits any file into small newline-delimited chunks without altering its bytes.
    chunks_df = files.read_matching(
        spark, pattern, partial(spark.read.text, lineSep="\n")
    ).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        concat("value", lit("\n")).cast("binary").alias("piece"),
    )
    sorted_df = chunks_df.repartition(
        get_shuffle_partitions(spark), "path"
    ).sortWithinPartitions("path", "split", "place")
    blocks_df = sorted_df.select("path", "piece").mapInArrow(
        partial(_extract_csv_blocks, header_patterns, block_bytes), _BLOCK_SCHEMA
    )
    schema = ", ".join(f"{name} string" for name in (*header_patterns, "path"))
    # Only one task can decompress an archive, but its blocks can be parsed in parallel. Grouping sends them to
    # Python one at a time, whereas a plain Arrow batch may hold thousands.
    return blocks_df.groupBy("path", "number").applyInArrow(
        lambda block: _parse(list(header_patterns), block), schema
    )


def _extract_csv_blocks(
    header_patterns: Mapping[str, str],
    block_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        zip(batch["path"].to_pylist(), batch["piece"].to_pylist()) for batch in batches
    )
    for path, archive_rows in groupby(rows, itemgetter(0)):
        members = _ZipStreamReader(map(itemgetter(1), archive_rows), path).members()
        data = next(
            (
                content
                for name, content in members
                if name.endswith(b".csv") and b"MetaData" not in name
            ),
            None,
        )
        if data is None:
            raise ValueError(f"found no data member in {path}")
        blocks = _split_csv_blocks(data, block_bytes)
        header, _, first_block = next(blocks).partition(b"\n")
        csv_columns = next(csv.reader([header.decode("utf-8-sig")]), [])
        selected_columns = [
            _first_match(pattern, csv_columns, f"{name} column in {path}")
            for name, pattern in header_patterns.items()
        ]
        for block_index, block in enumerate(chain([first_block], blocks)):
            text = b"\n".join([header, block])
            payload = {
                "size": [len(text)],
                "text": [pa.compress(text, _CODEC, asbytes=True)],
            }
            yield pa.record_batch(
                {
                    "path": [path],
                    "number": [block_index],
                    "wanted": [selected_columns],
                    **payload,
                }
            )


class _ZipStreamReader:
    """Single-pass ZIP reader that locates members by their local file headers."""

    def __init__(self, chunks: Iterator[bytes], path: str):
        self._pieces = chunks
        self._path = path
        self._ahead = bytearray()

    def members(self) -> Iterator[tuple[bytes, Iterator[bytes]]]:
        while self._read(len(_MEMBER)) == _MEMBER:
            header = struct.unpack(
                _LOCAL_HEADER_FORMAT, self._read(struct.calcsize(_LOCAL_HEADER_FORMAT))
            )
            flags, method, expected_crc, size, name_length, extra_length = header
            name = self._read(name_length)
            zip64_size = _parse_zip64_size(self._read(extra_length))
            descriptor_size = (
                0
                if not flags & _DATA_DESCRIPTOR_FLAG
                else 12 if zip64_size is None else 20
            )
            if method != _DEFLATED and (method != _STORED or descriptor_size):
                raise ValueError(
                    f"{self._path} has a member that is neither deflated nor stored with its size"
                )
            chunks = (
                self._inflated()
                if method == _DEFLATED
                else self._stored(zip64_size or size)
            )
            content = self._checked(chunks, expected_crc, descriptor_size)
            yield name, content
            for _ in content:
                pass

    def _checked(
        self, chunks: Iterator[bytes], expected_crc: int, descriptor_size: int
    ) -> Iterator[bytes]:
        actual_crc = 0
        for chunk in chunks:
            actual_crc = zlib.crc32(chunk, actual_crc)
            yield chunk
        if descriptor_size:
            self._ahead[:0] = self._read(len(_TRAILER)).removeprefix(_TRAILER)
            expected_crc = int.from_bytes(self._read(descriptor_size)[:4], "little")
        if actual_crc != expected_crc:
            raise ValueError(f"{self._path} is damaged")

    def _inflated(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        while not decompressor.eof:
            yield decompressor.decompress(
                decompressor.unconsumed_tail or self._read(_READ_BYTES), 4 * _READ_BYTES
            )
        self._ahead[:0] = decompressor.unused_data

    def _stored(self, size: int) -> Iterator[bytes]:
        return (
            self._read(min(_READ_BYTES, size - offset))
            for offset in range(0, size, _READ_BYTES)
        )

    def _read(self, size: int) -> bytes:
        while len(self._ahead) < size and (chunk := next(self._pieces, None)):
            self._ahead += chunk
        if size and not self._ahead:
            raise ValueError(f"{self._path} is damaged: it ends too early")
        data = bytes(self._ahead[:size])
        del self._ahead[:size]
        return data


def _parse_zip64_size(extra: bytes) -> int | None:
    """Return the size from a header's ZIP64 extra field, or None if the field is absent."""
    while len(extra) >= 4:
        tag, length = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA_ID:
            return int.from_bytes(extra[4:12], "little")
        extra = extra[4 + length :]
    return None


def _split_csv_blocks(chunks: Iterable[bytes], block_bytes: int) -> Iterator[bytes]:
    """Split CSV text into blocks at line breaks outside quoted fields."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if len(buffer) >= block_bytes:
            end, quote_count = len(buffer), buffer.count(b'"')
            while (
                newline_pos := buffer.rfind(b"\n", len(buffer) - len(chunk), end)
            ) >= 0:
                end, quote_count = newline_pos, quote_count - buffer.count(
                    b'"', newline_pos, end
                )
                if quote_count % 2 == 0:
                    yield bytes(buffer[: newline_pos + 1])
                    del buffer[: newline_pos + 1]
                    break
    yield bytes(buffer) + b"\n"


def _parse(names: list[str], group: pa.Table) -> pa.Table:
    (block,) = group.to_pylist()
    table = _parse_csv_block(
        pa.decompress(block["text"], block["size"], _CODEC), block["wanted"]
    ).rename_columns(names)
    return table.append_column("path", pa.repeat(block["path"], len(table)))


def _parse_csv_block(text: pa.Buffer, wanted: list[str]) -> pa.Table:
    convert_options = arrow_csv.ConvertOptions(
        include_columns=wanted,
        column_types=dict.fromkeys(wanted, pa.string()),
        null_values=[""],
        strings_can_be_null=True,
    )
    return arrow_csv.read_csv(
        pa.BufferReader(text),
        read_options=arrow_csv.ReadOptions(block_size=len(text) + 1, use_threads=False),
        parse_options=arrow_csv.ParseOptions(newlines_in_values=True),
        convert_options=convert_options,
    )


def _first_match(pattern: str, names: Iterable[str], description: str) -> str:
    for name in names:
        if re.search(pattern, name):
            return name
    raise ValueError(f"found no {description}: nothing matches {pattern}")
