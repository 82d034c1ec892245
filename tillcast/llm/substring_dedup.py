"""Passage deduplication using fixed-size blocks as anchors.

Each document is split into blocks of half a window, so every window contains a complete block. The blocks form
a sharded index, which is probed with the rolling hash at every word of every document. If a block matches
anywhere other than its own position, all matching positions become anchors for candidate duplicates. Each
anchor is then extended left and right to every full window that contains it. All anchors of a passage are
compared at once by window fingerprint, since pairwise comparison is quadratic for heavily duplicated passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm.arrays import counted, counts_to_offsets, lookup_indices
from tillcast.llm.passages import (
    CHUNK_BYTES,
    MESSAGE_SCHEMA,
    WINDOW_WORDS,
    Chunk,
    ChunkedCorpus,
    remove_duplicate_spans,
    resolve_first_occurrences,
    unpack_messages,
    pack_messages,
    build_shard_keys,
)

# Sentinel origin for messages that populate the index. They get no reply.
_INDEX_MARKER = -1


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every sequence of `window` words that also appears in a document with a smaller `doc_id`.

    Returns one row per input row: `doc_id`, the remaining `text`, `others` (see `restore_document_columns`),
    `n_words`, `n_removed` and `repeats`, the maximal removed spans with their zero-based `first_word`, `n_words`
    and earliest `source_doc_id`. Words are matched exactly, ignoring the whitespace between them, against the
    original text rather than the deduplicated text. Duplicates within a document, or among rows with the same
    id, are kept.

    Null or empty texts have no words and are returned unchanged. Texts are never truncated. Rows with a null id
    are ordered last. Other columns may have any names, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    chunks = ChunkedCorpus.deal(docs, chunk_bytes)
    block_size = (window + 1) // 2
    index_shards = chunks.shards(8)
    window_shards = chunks.shards(2)

    def compute_rolling_keys(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        positions = chunk.windows(block_size)
        return positions, build_shard_keys(
            chunk.hash_runs(positions, block_size), index_shards
        )

    def emit_blocks_and_probes(table: pa.Table) -> pa.Table:
        chunk = Chunk(table)
        positions, keys = compute_rolling_keys(chunk)
        block_keys, _ = counted(
            keys[(positions - chunk.offsets[chunk.owners(positions)]) % block_size == 0]
        )
        distinct_keys, counts = counted(keys)
        probe_keys = np.repeat(distinct_keys, np.minimum(counts, 2))
        keys_by_origin = {_INDEX_MARKER: block_keys, chunk.number: probe_keys}
        return pa.concat_tables(
            pack_messages(keys >> 32, keys.astype(np.uint32), origin)
            for origin, keys in keys_by_origin.items()
        )

    def extend_hits(table: pa.Table, messages: pa.Table) -> pa.Table:
        chunk = Chunk(table)
        hit_keys, shard_ids = unpack_messages(messages, np.uint32)
        positions, keys = compute_rolling_keys(chunk)
        is_anchor = np.zeros(len(chunk), bool)
        is_anchor[positions] = (
            lookup_indices(keys, shard_ids.astype(np.uint64) << 32 | hit_keys) >= 0
        )
        anchor_prefix_sum = counts_to_offsets(is_anchor)
        windows = chunk.windows(window)
        has_anchor = (
            anchor_prefix_sum[windows + window - block_size + 1]
            > anchor_prefix_sum[windows]
        )
        return chunk.claims(windows[has_anchor], window, window_shards)

    hits = (
        chunks.apply(emit_blocks_and_probes)
        .groupBy("target")
        .applyInArrow(_probe_index, MESSAGE_SCHEMA)
    )
    return remove_duplicate_spans(
        chunks, resolve_first_occurrences(chunks.answer(hits, extend_hits)), window
    )


def _probe_index(messages: pa.Table) -> pa.Table:
    """Send each chunk its probes that match a block with at least two hits; a block always matches itself once."""
    keys, origins = unpack_messages(messages, np.uint32)
    block_indices = lookup_indices(keys, keys[origins == _INDEX_MARKER])
    hits = np.flatnonzero((block_indices >= 0) & (origins != _INDEX_MARKER))
    duplicate_hits = hits[np.bincount(block_indices[hits])[block_indices[hits]] > 1]
    return pack_messages(
        origins[duplicate_hits], keys[duplicate_hits], messages["target"][0].as_py()
    )
