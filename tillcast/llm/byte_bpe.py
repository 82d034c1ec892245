"""Byte-level BPE using `.tiktoken` ranks, with merging and decoding done by Spark higher-order functions.

Document text is never shuffled. Each task dictionary-encodes its words and emits each distinct word once, as an
array of byte token IDs. A fold applies the merges to that array in rank order, using a literal map. The task then
reassembles the token IDs of each document. Common words are encoded once up front rather than in every task.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    get,
    lit,
    shiftright,
    size,
    transform,
    when,
    zip_with,
)

from tillcast.llm.arrays import counts_to_offsets, split_batches
from tillcast.llm.documents import evaluate_once, estimate_corpus_bytes, texts
from tillcast.llm.pattern_words import SPLIT_PATTERN, Splitter

# Each task runs two Python workers, whose batches are held both in the workers and in JVM off-heap memory.
# On executors with limited memory overhead, evaluate the result of `encode` with this session config.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# Bytes of text randomly sampled to build the common-word cache. This affects performance only, never results.
COMMON_WORDS_SAMPLE_BYTES = 48 * 2**20

# The common-word cache is sent to every task, so limit both the word count and the bytes per word.
_COMMON_WORDS, _COMMON_BYTES = 600_000, 24

# A task clears its local cache of non-common words once it exceeds this size.
MAX_LOCAL_WORDS = 250_000

# The fold is quadratic in word length. Longer words use an equivalent heap-based merge.
MAX_FOLD_BYTES = 512

# Each fold element packs a token ID in its low bits and the rank of its merge with the next token in its high bits.
_ID_BITS = 24
_ID_MASK = 2**_ID_BITS - 1
_NO_MERGE = _ID_MASK << _ID_BITS

# One row per batch: the documents as dictionary indices, plus the words this batch added to the dictionary.
_INDEXED_WORDS_SCHEMA = "doc_ids array<long>, bounds array<long>, numbers binary, first_new long, new_words array<array<long>>"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a `.tiktoken` file. A token's rank is also its ID."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    common_text_bytes: int = COMMON_WORDS_SAMPLE_BYTES,
    own_words: int = MAX_LOCAL_WORDS,
) -> DataFrame:
    """Tokenize each row's full text without special tokens, returning `doc_id` and `ids`.

    Null or empty text yields no IDs. Rank ties go to the leftmost merge. Duplicate rows and rows with a null
    `doc_id` are encoded normally, other columns are ignored, and empty input yields an empty result.
    """
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= _ID_MASK
    ):
        raise ValueError(
            f"every single byte needs a rank, and all ranks must be below {_ID_MASK}"
        )
    text_df = texts(docs)
    splitter = Splitter(pattern)
    merged_ids = apply_bpe_merges(col("new_words"), ranks)

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = splitter.split(batch["text"])[0].unique()
            short_words = words.filter(
                pc.binary_length(words).to_numpy() <= _COMMON_BYTES
            )
            yield pa.record_batch(
                {
                    "word": short_words,
                    "spelling": _initial_token_ids(short_words.to_pylist(), ranks),
                }
            )

    sample_df = text_df.sample(
        min(common_text_bytes / max(estimate_corpus_bytes(text_df), 1), 1.0), seed=0
    )
    words_df = sample_df.mapInArrow(
        extract_distinct_words, "word binary, spelling array<long>"
    ).distinct()
    encoded_df = words_df.withColumn("new_words", array("spelling")).select(
        "word", merged_ids[0].alias("ids")
    )
    common_words, common_ids = (
        column.combine_chunks()
        for column in encoded_df.limit(_COMMON_WORDS).toArrow().columns
    )

    def index_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = common_words.cast(pa.binary())
        for batch in split_batches(batches):
            first_new = (
                len(common_words)
                if len(dictionary) > len(common_words) + own_words
                else len(dictionary)
            )
            words, offsets = splitter.split(batch["text"])
            indices, dictionary = _dictionary_encode_words(
                words, dictionary[:first_new]
            )
            new_words = _initial_token_ids(dictionary[first_new:].to_pylist(), ranks)
            yield pa.record_batch(
                {
                    "doc_ids": _to_single_list_array(batch["doc_id"]),
                    "bounds": _to_single_list_array(offsets),
                    "numbers": [indices.tobytes()],
                    "first_new": [first_new],
                    "new_words": _to_single_list_array(new_words),
                }
            )

    def assemble_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cached_ids = common_ids
        for doc_ids, offsets, indices, first_new, new_words in chain.from_iterable(
            zip(*b.columns) for b in batches
        ):
            if first_new.as_py() not in (len(common_ids), len(cached_ids)):
                raise RuntimeError(
                    "rows must stay in the order in which their words were numbered"
                )
            cached_ids = pa.concat_arrays(
                [
                    cached_ids[: first_new.as_py()],
                    new_words.values.cast(cached_ids.type),
                ]
            )
            ids_by_word = cached_ids.take(np.frombuffer(indices.as_buffer(), np.int32))
            ids_by_document = pa.ListArray.from_arrays(
                ids_by_word.offsets.take(offsets.values), ids_by_word.values
            )
            yield pa.record_batch({"doc_id": doc_ids.values, "ids": ids_by_document})

    indexed_df = text_df.mapInArrow(index_words, _INDEXED_WORDS_SCHEMA).withColumn(
        "new_words", merged_ids
    )
    return indexed_df.mapInArrow(assemble_documents, "doc_id long, ids array<int>")


def decode(token_ids: Column, ranks: Mapping[bytes, int]) -> Column:
    """Decode an array of token IDs to bytes. Null and unknown IDs are skipped; a null array returns null."""
    tokens = {rank: base64.b64encode(token).decode() for token, rank in ranks.items()}
    vocab = _json_literal(
        [tokens.get(rank) for rank in range(max(tokens) + 1)], "array<binary>"
    )
    # `array_join` copies the raw bytes in one pass; folding with `concat` would copy the result at every step.
    return array_join(
        transform(token_ids, lambda token: get(vocab.cast("array<string>"), token)), ""
    ).cast("binary")


def apply_bpe_merges(words: Column, ranks: Mapping[bytes, int]) -> Column:
    """Apply all BPE merges, lowest rank first, to an array of words, each given as an array of byte token IDs."""
    # Spark map lookups are linear scans, so hash the rank map into buckets of one or two entries.
    sentinel_id = max(ranks.values()) + 1
    num_buckets = 2 ** sentinel_id.bit_length()
    multiplier = int(num_buckets * 0.618) | 1
    buckets: list[dict[int, int]] = [{} for _ in range(num_buckets)]
    for token, rank in ranks.items():
        for split_pos in range(1, len(token)):
            left, right = ranks.get(token[:split_pos]), ranks.get(token[split_pos:])
            if left is not None and right is not None:
                buckets[(left * multiplier + right) % num_buckets][right] = (
                    rank << _ID_BITS | left
                )
    rank_map = _json_literal(
        [bucket or None for bucket in buckets], "array<map<string,long>>"
    ).cast("array<map<long,long>>")

    def merge_word(word: Column, table: Column) -> Column:
        def lookup_pair(left: Column, right: Column) -> Column:
            bucket = table[(left * multiplier + right).bitwiseAND(num_buckets - 1)]
            return coalesce(bucket[right], left.bitwiseOR(_NO_MERGE))

        def merge_at(packed: Column, pos: Column) -> Column:
            token = shiftright(packed[pos], _ID_BITS)
            prev_id = packed[pos - 1].bitwiseAND(_ID_MASK)
            next_id = get(packed, pos + 2).bitwiseAND(_ID_MASK)
            updated = zip_with(
                array(prev_id, token), array(token, next_id), lookup_pair
            )
            return flatten(
                array(
                    F.slice(packed, 1, pos - 1),
                    updated,
                    F.slice(packed, pos + 3, MAX_FOLD_BYTES),
                )
            )

        def merge_best_pair(packed: Column, _: Column) -> Column:
            # Replace each token ID with its position, so the minimum locates the leftmost lowest-rank merge.
            merge_keys = transform(
                packed, lambda entry, pos: entry.bitwiseAND(_NO_MERGE) + pos
            )
            merged = evaluate_once(
                array_min(merge_keys).bitwiseAND(_ID_MASK).cast("int"),
                lambda pos: merge_at(packed, pos),
            )
            return when(array_min(packed) < _NO_MERGE, merged).otherwise(packed)

        def unpack_ids(packed: Column) -> Column:
            return transform(
                F.slice(packed, 2, MAX_FOLD_BYTES),
                lambda entry: entry.bitwiseAND(_ID_MASK).cast("int"),
            )

        # Prepend a sentinel that never merges, so the first byte has a left neighbour.
        initial_packed = zip_with(
            concat(array(lit(sentinel_id).cast("long")), word), word, lookup_pair
        )
        merged_ids = aggregate(word, initial_packed, merge_best_pair, unpack_ids)
        return when(size(word).between(2, MAX_FOLD_BYTES), merged_ids).otherwise(
            word.cast("array<int>")
        )

    return evaluate_once(
        rank_map,
        lambda table: transform(
            words.cast("array<array<long>>"), lambda word: merge_word(word, table)
        ),
    )


def _json_literal(value: list, schema: str) -> Column:
    """Build a large literal from a single JSON string, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), schema)


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _dictionary_encode_words(
    words: pa.Array, dictionary: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return each word's dictionary index, and the dictionary with each unseen word appended once."""
    encoded = words.dictionary_encode()
    # Building the hash table on the batch's words keeps it far smaller than building it on the full dictionary.
    matches = pc.index_in(dictionary, encoded.dictionary).fill_null(-1).to_numpy()
    indices = np.full(len(encoded.dictionary), -1, np.int32)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    unseen = np.flatnonzero(indices < 0)
    indices[unseen] = len(dictionary) + np.arange(len(unseen))
    return indices[encoded.indices.to_numpy()], pa.concat_arrays(
        [dictionary, encoded.dictionary.take(unseen)]
    )


def _initial_token_ids(words: list[bytes], ranks: Mapping[bytes, int]) -> pa.Array:
    """Return each word's byte token IDs, or its final IDs if it is a single token or too long for the fold."""
    special_cases = {
        i: word
        for i, word in enumerate(words)
        if word in ranks or len(word) > MAX_FOLD_BYTES
    }
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])[
        np.frombuffer(b"".join(words), np.uint8)
    ]
    byte_ids_by_word = pa.ListArray.from_arrays(
        counts_to_offsets([len(word) for word in words]), byte_ids
    )
    final_ids = [
        [ranks[word]] if word in ranks else _merge_by_heap(word, ranks)
        for word in special_cases.values()
    ]
    take_indices = np.arange(len(words))
    take_indices[list(special_cases)] = len(words) + np.arange(len(special_cases))
    return pa.concat_arrays(
        [byte_ids_by_word, pa.array(final_ids, byte_ids_by_word.type)]
    ).take(take_indices)


def _merge_by_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word of any length using a min-heap of merges. Tokens form a linked list indexed by start offset."""
    next_pos = list(range(1, len(word) + 2))
    prev_pos = list(range(-1, len(word)))
    merge_heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int) -> None:
        middle = next_pos[start]
        if (
            start >= 0
            and middle < len(word)
            and (rank := ranks.get(word[start : next_pos[middle]])) is not None
        ):
            heapq.heappush(merge_heap, (rank, start, middle, next_pos[middle]))

    for start in range(len(word)):
        push_candidate(start)
    while merge_heap:
        _, start, middle, stop = heapq.heappop(merge_heap)
        if next_pos[start] == middle and next_pos[middle] == stop:
            next_pos[start], next_pos[middle], prev_pos[stop] = stop, 0, start
            push_candidate(prev_pos[start])
            push_candidate(start)
    return [ranks[word[start:stop]] for start, stop in enumerate(next_pos[:-1]) if stop]
