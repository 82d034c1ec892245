"""Shared by both passage deduplication operators: chunking, messaging, first-occurrence lookup and span removal.

A **window** is a fixed-length sequence of consecutive words in one document. It is a duplicate if a document
with a smaller `doc_id` contains the same sequence, and every word in a duplicate window is removed.

Texts are shuffled once, into chunks of a few megabytes that every pass rereads. Chunks and search shards
exchange requests and replies as **messages**: single rows that each hold a packed array of small records.
A chunk emits a key at most twice, regardless of how many of its documents contain it. This limits skew: a hot
passage adds at most two records per chunk to its shard.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tillcast.llm.arrays import (
    pack_binary_column,
    unpack_binary_column,
    lookup_indices,
    find_run_starts,
)
from tillcast.llm.documents import pack_passthrough_columns, estimate_corpus_bytes
from tillcast.llm.words import HASH_BASES, WordBatch
from tillcast.session import get_shuffle_partitions

WINDOW_WORDS = 50
CHUNK_BYTES = 4 * 2**20

MESSAGE_SCHEMA = "target long, origin long, records binary"

# A window's fingerprint and a document that contains it. A second, independent hash selects the shard that
# compares fingerprints.
OCCURRENCE_DTYPE = np.dtype([("fingerprint", np.uint64), ("doc_id", np.int64)])

_DUPLICATE_SPANS_SCHEMA = (
    "array<struct<first_word: long, n_words: long, source_doc_id: long>>"
)


@dataclass(frozen=True)
class ChunkedCorpus:
    """A DataFrame of documents partitioned into `count` evenly sized chunks."""

    rows: DataFrame
    count: int

    @staticmethod
    def deal(docs: DataFrame, chunk_bytes: int) -> ChunkedCorpus:
        """Estimate the corpus size and partition by row hash, spreading duplicates and hot sources across chunks."""
        num_chunks = max(
            ceil(estimate_corpus_bytes(docs) / chunk_bytes),
            get_shuffle_partitions(docs.sparkSession),
        )
        chunk_id = pmod(xxhash64("doc_id", "text"), lit(num_chunks))
        return ChunkedCorpus(
            pack_passthrough_columns(docs)
            .withColumn("chunk", chunk_id)
            .repartition("chunk"),
            num_chunks,
        )

    def shards(self, chunks_per_shard: int) -> int:
        """Return the number of shards needed for each to receive the output of `chunks_per_shard` chunks."""
        return max(
            ceil(self.count / chunks_per_shard),
            get_shuffle_partitions(self.rows.sparkSession),
        )

    def apply(self, func: Callable[[pa.Table], pa.Table]) -> DataFrame:
        """Apply `func` to each chunk and return the messages it emits."""
        return self.rows.groupBy("chunk").applyInArrow(func, MESSAGE_SCHEMA)

    def answer(
        self,
        replies: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema=MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Cogroup each chunk with the messages addressed to it and apply `func`."""
        return (
            self.rows.groupBy("chunk")
            .cogroup(replies.groupBy("target"))
            .applyInArrow(func, schema)
        )


class Chunk(WordBatch):
    """The words of one chunk. Rows with a null `doc_id` are ordered after all others."""

    def __init__(self, table: pa.Table):
        super().__init__(table["text"])
        self.number = table["chunk"][0].as_py()
        self._doc_ids = table["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()

    def doc_ids(self, positions: np.ndarray) -> np.ndarray:
        """Return the `doc_id` for each word position."""
        return self._doc_ids[self.owners(positions)]

    def claims(self, windows: np.ndarray, width: int, shards: int) -> pa.Table:
        """Build messages for `resolve_first_occurrences` with each window's min and max `doc_id` in this chunk."""
        fingerprints = self.hash_runs(windows, width)
        order = np.argsort(fingerprints)
        run_starts = find_run_starts(fingerprints[order])
        doc_ids = self.doc_ids(windows)[order]
        min_ids = np.minimum.reduceat(doc_ids, run_starts)
        max_ids = np.maximum.reduceat(doc_ids, run_starts)
        selected = order[np.concatenate([run_starts, run_starts[max_ids > min_ids]])]
        targets = self.hash_runs(windows[selected], width, HASH_BASES[1]) % shards
        return pack_messages(
            targets,
            build_occurrences(
                fingerprints[selected], np.append(min_ids, max_ids[max_ids > min_ids])
            ),
            self.number,
        )


def build_occurrences(fingerprints: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Build a structured array of `OCCURRENCE_DTYPE` records."""
    records = np.empty(len(fingerprints), OCCURRENCE_DTYPE)
    records["fingerprint"], records["doc_id"] = fingerprints, doc_ids
    return records


def pack_messages(targets: np.ndarray, records: np.ndarray, origin: int) -> pa.Table:
    """Group records by target and pack each group into one message row."""
    order = np.argsort(targets, kind="stable")
    starts = find_run_starts(targets[order])
    packed = pack_binary_column(records[order], np.append(starts, len(order)))
    distinct_targets = targets[order[starts]].astype(np.int64)
    return pa.table(
        {
            "target": distinct_targets,
            "origin": np.full(len(starts), origin, np.int64),
            "records": packed,
        }
    )


def empty_messages() -> pa.Table:
    """Return an empty table with the message schema."""
    return pack_messages(np.empty(0, np.int64), np.empty(0, np.uint8), 0)


def unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records packed in `messages` and the origin of each record."""
    records, offsets = unpack_binary_column(messages["records"], dtype)
    return records, np.repeat(messages["origin"].to_numpy(), np.diff(offsets))


def build_shard_keys(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Replace the high 32 bits of each hash with its shard id. Only the low 32 bits need to be sent to the shard.

    Shard size does not grow with the corpus, so neither does the false positive rate. False positives only cost
    an extra comparison.
    """
    return ((hashes >> 32) * shards >> 32 << 32) | (hashes & 0xFFFFFFFF)


def resolve_first_occurrences(occurrences: DataFrame) -> DataFrame:
    """Find each window's smallest `doc_id` and send it to every chunk that reported a later occurrence."""

    def resolve_shard(messages: pa.Table) -> pa.Table:
        records, origins = unpack_messages(messages, OCCURRENCE_DTYPE)
        order = np.argsort(records["fingerprint"])
        fingerprints = records["fingerprint"][order]
        doc_ids = records["doc_id"][order]
        run_starts = find_run_starts(fingerprints)
        min_ids = np.repeat(
            np.minimum.reduceat(doc_ids, run_starts),
            np.diff(run_starts, append=len(order)),
        )
        is_duplicate = doc_ids > min_ids
        return pack_messages(
            origins[order[is_duplicate]],
            build_occurrences(fingerprints[is_duplicate], min_ids[is_duplicate]),
            messages["target"][0].as_py(),
        )

    return occurrences.groupBy("target").applyInArrow(resolve_shard, MESSAGE_SCHEMA)


def remove_duplicate_spans(
    chunks: ChunkedCorpus, first_occurrences: DataFrame, width: int
) -> DataFrame:
    """Find duplicate windows using `first_occurrences`, merge them into maximal spans and remove those spans."""

    def deduplicate_chunk(table: pa.Table, messages: pa.Table) -> pa.Table:
        chunk = Chunk(table)
        occurrences, _ = unpack_messages(messages, OCCURRENCE_DTYPE)
        windows = chunk.windows(width)
        indices = lookup_indices(
            chunk.hash_runs(windows, width), occurrences["fingerprint"]
        )
        windows = windows[indices >= 0]
        source_ids = occurrences["doc_id"][indices[indices >= 0]]
        is_duplicate = source_ids < chunk.doc_ids(windows)
        windows = windows[is_duplicate]
        source_ids = source_ids[is_duplicate]

        window_rows = chunk.owners(windows)
        span_breaks = np.flatnonzero(
            (np.diff(window_rows, prepend=-1) > 0)
            | (np.diff(windows, prepend=0) > width)
        )
        span_rows = window_rows[span_breaks]
        starts = windows[span_breaks]
        stops = np.maximum.reduceat(windows, span_breaks) + width
        span_offsets = np.searchsorted(span_rows, np.arange(len(table) + 1))
        spans = list(zip(starts.tolist(), stops.tolist()))
        deduped_texts = [
            chunk.text_without(row, spans[span_offsets[row] : span_offsets[row + 1]])
            for row in range(len(table))
        ]
        duplicate_spans = pa.StructArray.from_arrays(
            [
                starts - chunk.offsets[span_rows],
                stops - starts,
                np.minimum.reduceat(source_ids, span_breaks),
            ],
            ["first_word", "n_words", "source_doc_id"],
        )
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "text": pa.array(
                    deduped_texts, pa.binary(), mask=table["text"].is_null().to_numpy()
                ).view(pa.string()),
                "others": table["others"],
                "n_words": chunk.counts,
                "n_removed": np.bincount(span_rows, stops - starts, len(table)).astype(
                    np.int64
                ),
                "repeats": pa.ListArray.from_arrays(span_offsets, duplicate_spans),
            }
        )

    added_columns = {
        "n_words": "long",
        "n_removed": "long",
        "repeats": _DUPLICATE_SPANS_SCHEMA,
    }
    template_df = chunks.rows.drop("chunk").withColumns(
        {name: lit(None).cast(data_type) for name, data_type in added_columns.items()}
    )
    return chunks.answer(first_occurrences, deduplicate_chunk, template_df.schema)
