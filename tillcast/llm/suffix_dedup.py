"""Passage deduplication using a sparse suffix array.

Each window selects its **minimizer**: the n-gram with the smallest hash, where n is a third of the window size.
Identical windows select the same n-gram and adjacent windows usually select the same position, so only about
one suffix in eighteen is retained. Suffixes with a unique minimizer cannot match and are pruned. The rest are
sharded by minimizer, sorted by their words and compared with their neighbors to extend each match to the
right. Sorting the preceding words, read in reverse, extends it to the left.

The suffixes of a hot minimizer would all land in one shard. To avoid this skew, their windows are distributed
across all shards and compared by fingerprint, which gives the same result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm.arrays import counted, mix64, lookup_indices, find_run_starts
from tillcast.llm.passages import (
    CHUNK_BYTES,
    MESSAGE_SCHEMA,
    WINDOW_WORDS,
    Chunk,
    ChunkedCorpus,
    remove_duplicate_spans,
    resolve_first_occurrences,
    build_occurrences,
    empty_messages,
    unpack_messages,
    pack_messages,
    build_shard_keys,
)
from tillcast.llm.words import WordBatch

# A minimizer with more suffixes than this is treated as a hot key.
HOT_KEY_THRESHOLD = 1000

_KEY_COUNT_DTYPE = np.dtype([("key", np.uint32), ("count", np.uint32)])
_SUFFIX_SCHEMA = "shard long, origin long, doc_id long, lead long, excerpt binary"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    crowd: int = HOT_KEY_THRESHOLD,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every passage of at least `window` words that also appears in a document with a smaller `doc_id`.

    Returns one row per input row: `doc_id`, the remaining `text`, `others` (see `restore_document_columns`),
    `n_words`, `n_removed` and `repeats`, the maximal removed spans with their zero-based `first_word`, `n_words`
    and earliest `source_doc_id`. Words are matched exactly, ignoring the whitespace between them. The first
    occurrence of a passage is kept, as are duplicates within a document or among rows with the same id.
    `crowd` is the suffix count above which a minimizer is treated as a hot key.

    Null or empty texts have no words and are returned unchanged. Texts are never truncated. Rows with a null id
    are ordered last. Other columns may have any names, and empty input produces empty output.
    """
    if window < 1 or crowd < 1:
        raise ValueError("window and crowd must be positive")
    chunks = ChunkedCorpus.deal(docs, chunk_bytes)
    key_count_shards = chunks.shards(64)
    suffix_shards = chunks.shards(1)
    window_shards = chunks.shards(2)

    def emit_minimizer_counts(table: pa.Table) -> pa.Table:
        chunk = Chunk(table)
        keys, counts = counted(_SelectedSuffixes(chunk, window, key_count_shards).keys)
        return pack_messages(keys >> 32, _build_key_counts(keys, counts), chunk.number)

    def merge_counts(messages: pa.Table) -> pa.Table:
        key_counts, origins = unpack_messages(messages, _KEY_COUNT_DTYPE)
        group_ids = lookup_indices(key_counts["key"], key_counts["key"])
        totals = np.minimum(
            np.bincount(group_ids, key_counts["count"])[group_ids], crowd + 1
        )
        is_duplicate = totals > 1
        replies = _build_key_counts(
            key_counts["key"][is_duplicate], totals[is_duplicate]
        )
        return pack_messages(
            origins[is_duplicate], replies, messages["target"][0].as_py()
        )

    def extract_keys(messages: pa.Table, hot: bool) -> np.ndarray:
        key_counts, shards = unpack_messages(messages, _KEY_COUNT_DTYPE)
        return (shards.astype(np.uint64) << 32 | key_counts["key"])[
            (key_counts["count"] > crowd) == hot
        ]

    def emit_suffixes(table: pa.Table, messages: pa.Table) -> pa.Table:
        chunk = Chunk(table)
        selected = _SelectedSuffixes(chunk, window, key_count_shards)
        is_candidate = (
            lookup_indices(selected.keys, extract_keys(messages, hot=False)) >= 0
        )
        first_words = selected.windows[selected.runs[is_candidate]]
        last_words = first_words + selected.window_counts[is_candidate] + window - 2
        excerpts = [
            chunk.raw[start:stop]
            for start, stop in zip(chunk.starts[first_words], chunk.stops[last_words])
        ]
        return pa.table(
            {
                "shard": (mix64(selected.keys[is_candidate]) % suffix_shards).astype(
                    np.int64
                ),
                "origin": np.full(len(first_words), chunk.number, np.int64),
                "doc_id": chunk.doc_ids(first_words),
                "lead": selected.places[is_candidate] - first_words,
                "excerpt": pa.array(excerpts, pa.binary()),
            }
        )

    def emit_hot_key_windows(table: pa.Table, messages: pa.Table) -> pa.Table:
        hot_keys = extract_keys(messages, hot=True)
        if not len(hot_keys):
            return empty_messages()
        chunk = Chunk(table)
        selected = _SelectedSuffixes(chunk, window, key_count_shards)
        is_hot = np.repeat(
            lookup_indices(selected.keys, hot_keys) >= 0, selected.window_counts
        )
        return chunk.claims(selected.windows[is_hot], window, window_shards)

    totals = (
        chunks.apply(emit_minimizer_counts)
        .groupBy("target")
        .applyInArrow(merge_counts, MESSAGE_SCHEMA)
    )
    suffixes = chunks.answer(totals, emit_suffixes, _SUFFIX_SCHEMA)
    matches = suffixes.groupBy("shard").applyInArrow(
        lambda table: _match_suffixes(table, window), MESSAGE_SCHEMA
    )
    return remove_duplicate_spans(
        chunks,
        matches.union(
            resolve_first_occurrences(chunks.answer(totals, emit_hot_key_windows))
        ),
        window,
    )


class _SelectedSuffixes:
    """The suffixes that start at the minimizers of a chunk's windows.

    Suffix `s` starts at word position `places[s]` and has the minimizer key `keys[s]`. It is selected by
    `window_counts[s]` consecutive windows, the first of which starts at word position `windows[runs[s]]`.
    """

    def __init__(self, words: WordBatch, window: int, shards: int):
        ngram_size = (window + 2) // 3
        positions = np.arange(max(len(words) - ngram_size + 1, 0))
        hashes = words.hash_runs(positions, ngram_size)
        # Pack the position into the low bits so the sliding minimum also gives the argmin, leftmost on ties.
        sliding_min = hashes >> 32 << 32 | positions.astype(np.uint64)
        covered = 1
        while step := min(covered, window - ngram_size + 1 - covered):
            sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
            covered = covered + step
        self.windows = words.windows(window)
        minimizer_positions = (sliding_min[self.windows] & 0xFFFFFFFF).astype(np.int64)
        self.runs = find_run_starts(minimizer_positions)
        self.window_counts = np.diff(self.runs, append=len(minimizer_positions))
        self.places = minimizer_positions[self.runs]
        self.keys = build_shard_keys(mix64(hashes[self.places]), shards)


def _build_key_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    records = np.empty(len(keys), _KEY_COUNT_DTYPE)
    records["key"], records["count"] = keys, counts
    return records


def _match_suffixes(suffixes: pa.Table, window: int) -> pa.Table:
    """Find the duplicate windows in one shard. Each suffix starts after the first `lead` words of its `excerpt`."""
    words = WordBatch(suffixes["excerpt"])
    word_ids = words.column().dictionary_encode().indices.to_numpy()
    doc_ids, origins, left_lengths = (
        suffixes[name].to_numpy() for name in ("doc_id", "origin", "lead")
    )
    positions = words.offsets[:-1] + left_lengths
    right_ranks, right_lcp = _compute_ranks_and_lcp(
        word_ids, positions, words.counts - left_lengths, 1
    )
    left_ranks, left_lcp = _compute_ranks_and_lcp(
        word_ids, positions - 1, left_lengths, -1
    )

    duplicate_rows, starts, source_ids = [], [], []
    for offset in range(left_lengths.max() + 1):
        # Two suffixes share a window if, in both sort orders, every LCP between them covers that side of it.
        candidates = np.flatnonzero(
            (left_lengths >= offset) & (words.counts - left_lengths >= window - offset)
        )
        right_groups = np.cumsum(right_lcp < window - offset)[right_ranks[candidates]]
        left_groups = np.cumsum(left_lcp < offset)[left_ranks[candidates]]
        group_keys = right_groups * (len(suffixes) + 1) + left_groups
        group_ids = lookup_indices(group_keys, group_keys)
        min_ids = doc_ids[candidates]
        np.minimum.at(min_ids, group_ids, doc_ids[candidates])
        is_duplicate = doc_ids[candidates] > min_ids[group_ids]
        duplicate_rows.append(candidates[is_duplicate])
        starts.append(positions[candidates[is_duplicate]] - offset)
        source_ids.append(min_ids[group_ids[is_duplicate]])
    records = build_occurrences(
        words.hash_runs(np.concatenate(starts), window), np.concatenate(source_ids)
    )
    return pack_messages(
        origins[np.concatenate(duplicate_rows)], records, suffixes["shard"][0].as_py()
    )


def _compute_ranks_and_lcp(
    word_ids: np.ndarray, positions: np.ndarray, lengths: np.ndarray, direction: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the word sequences read from `positions` in the given `direction`.

    Returns each sequence's rank and, indexed by rank, the length in words of its longest common prefix (LCP)
    with the previous sequence.
    """
    steps = np.arange(lengths.max() + 1)
    sequences = np.where(
        steps < lengths[:, None],
        word_ids.take(positions[:, None] + direction * steps, mode="clip"),
        -1,
    )
    order = np.argsort(sequences.view(f"V{sequences.strides[0]}").ravel())
    sequences = sequences[order]
    lcp = np.argmax((sequences[1:] != sequences[:-1]) | (sequences[1:] < 0), axis=1)
    return np.argsort(order), np.concatenate([[0], lcp])
