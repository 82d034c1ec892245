"""Sequence packing that places documents with similar vocabulary in the same training sequence.

Documents are tokenized once and routed to shards by a weighted MinHash that, like BM25, favors rare terms.
Each shard builds its own BM25 inverted index using corpus-wide term weights. A sequence starts with a seed
document and is filled with the shard's unused documents in descending order of BM25 score against the seed.
The document that overflows is split and its remainder seeds the next sequence, so only the last sequence in a
shard can be partially filled.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64

from tillcast.llm.arrays import (
    pack_binary_column,
    unpack_binary_column,
    counted,
    mix64,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    split_batches,
)
from tillcast.llm.documents import texts
from tillcast.llm.slot_counts import count_slots
from tillcast.llm.tokens import TermHasher, TextEncoding
from tillcast.operators.relational import lookup_join
from tillcast.sources.scratch import materialize, materialized

SEQUENCE_TOKENS = 4096

# Target number of sequences per shard. Padding averages half a sequence per shard, or 0.2%.
SHARD_SEQUENCES = 256

# Standard BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1, B = 1.2, 0.75

# Routing keys with more than this fraction of a shard's tokens are split into partitions of that size.
_ROUTE_SHARE = 1 / 8

_ENCODED_SCHEMA = "doc_id long, doc_tokens long, ids binary"
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id` and pack the tokens into sequences of at most `sequence_tokens`.

    Returns one row per document chunk: `doc_id`, the chunk's `start` and `length` within the document's
    `doc_tokens` tokens, its `sequence_id` and `offset` in that sequence, and its token `ids` as little-endian
    uint32. Sequence ids are unique but not consecutive. The result is independent of input order and partitioning.

    Null or empty texts produce only `eos_token_id`. Texts longer than a sequence span multiple sequences. Score
    ties are broken by ascending `doc_id`. Duplicate rows and rows with a null id are packed normally. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    if sequence_tokens < 1 or shard_sequences < 1:
        raise ValueError("sequence_tokens and shard_sequences must be positive")
    encoding = TextEncoding(tokenizer_path, eos_token_id)
    term_hasher = encoding.terms
    with materialized(_encode_documents(docs, encoding)) as encoded:
        n_docs, n_tokens = encoded.agg(
            count("*"), coalesce(F.sum("doc_tokens"), lit(0))
        ).first()
        doc_freqs = _count_document_frequencies(encoded, term_hasher)
        keyed_docs = materialize(_add_routing_keys(encoded, term_hasher, doc_freqs))
    idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(np.float32)
    avg_doc_length = n_tokens / max(n_docs, 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        token_ids, offsets = unpack_binary_column(shard["ids"], term_hasher.id_type)
        doc_lengths = np.diff(offsets)
        index = _InvertedIndex(
            *term_hasher.counted(token_ids, offsets), idf, doc_lengths / avg_doc_length
        )
        order = _retrieval_order(index, doc_lengths, sequence_tokens)

        # Concatenate the documents in retrieval order and split at every document or sequence boundary.
        doc_offsets = counts_to_offsets(doc_lengths[order])
        chunk_offsets = np.union1d(
            doc_offsets, np.arange(0, doc_offsets[-1], sequence_tokens)
        )
        doc_positions = (
            np.searchsorted(doc_offsets, chunk_offsets[:-1], side="right") - 1
        )
        token_stream, _ = unpack_binary_column(
            shard["ids"].take(order), term_hasher.id_type
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(order[doc_positions]),
                "start": chunk_offsets[:-1] - doc_offsets[doc_positions],
                "length": np.diff(chunk_offsets),
                "doc_tokens": doc_lengths[order[doc_positions]],
                "sequence_id": (shard["shard"][0].as_py() << 32)
                + chunk_offsets[:-1] // sequence_tokens,
                "offset": chunk_offsets[:-1] % sequence_tokens,
                "ids": pack_binary_column(token_stream.astype("<u4"), chunk_offsets),
            }
        )

    return (
        _assign_shards(keyed_docs, n_tokens, sequence_tokens * shard_sequences)
        .groupBy("shard")
        .applyInArrow(pack_shard, _PIECE_SCHEMA)
    )


def _encode_documents(docs: DataFrame, encoding: TextEncoding) -> DataFrame:
    """Tokenize each document and return its token `ids` and token count."""
    # Workers reuse broadcast values across tasks, which preserves the encoding's word cache.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_encoding = worker_cache.value.setdefault("encoding", encoding)
        for batch in split_batches(batches):
            token_ids, offsets = cached_encoding.encode(batch["text"])
            packed_ids = pack_binary_column(token_ids, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "doc_tokens": np.diff(offsets),
                    "ids": packed_ids,
                }
            )

    return texts(docs).mapInArrow(encode_batches, _ENCODED_SCHEMA)


def _count_document_frequencies(
    encoded: DataFrame, term_hasher: TermHasher
) -> np.ndarray:
    """Compute each term's corpus-wide document frequency. Feature hashing bounds the table at 8 MB."""

    def extract_distinct_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in split_batches(batches, "ids"):
            yield term_hasher.counted(
                *unpack_binary_column(batch["ids"], term_hasher.id_type)
            )[1]

    return count_slots(encoded.select("ids"), extract_distinct_terms)


def _add_routing_keys(
    encoded: DataFrame, term_hasher: TermHasher, doc_freqs: np.ndarray
) -> DataFrame:
    """Add `route` and `branch`: two independent weighted MinHashes of a document's terms, or -1 if it has none."""
    ranks_by_column = {
        "route": _term_ranks(doc_freqs, 0),
        "branch": _term_ranks(doc_freqs, 1),
    }

    def append_minhashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            doc_indices, terms = term_hasher.of(
                *unpack_binary_column(batch["ids"], term_hasher.id_type)
            )
            starts = find_run_starts(doc_indices)
            for name, ranks in ranks_by_column.items():
                min_ranks = np.full(len(batch), -1)
                min_ranks[doc_indices[starts]] = np.minimum.reduceat(
                    ranks.take(terms), starts
                )
                batch = batch.append_column(name, pa.array(min_ranks))
            yield batch

    return encoded.mapInArrow(
        append_minhashes, f"{_ENCODED_SCHEMA}, route long, branch long"
    )


def _term_ranks(doc_freqs: np.ndarray, seed: int) -> np.ndarray:
    """Rank terms in a seeded random order, with the chance of ranking first inverse to document frequency.

    Terms that occur in only one document rank last because they cannot match another document.
    """
    hashes = mix64(
        np.arange(1, len(doc_freqs) + 1, dtype=np.uint64) + seed * len(doc_freqs)
    )
    exponential_samples = -np.log((hashes + 0.5) / 2.0**64) * doc_freqs
    ranks = np.empty(len(doc_freqs), np.int32)
    ranks[np.lexsort((exponential_samples, doc_freqs < 2))] = np.arange(len(doc_freqs))
    return ranks


def _assign_shards(keyed_docs: DataFrame, tokens: int, shard_tokens: int) -> DataFrame:
    """Assign each document a `shard`. To limit skew, split hot routes by `branch` and salt only hot branches."""
    token_counts = materialize(
        keyed_docs.groupBy("route", "branch").agg(F.sum("doc_tokens").alias("tokens"))
    )
    n_partitions = F.ceil(F.sum("tokens") / (_ROUTE_SHARE * shard_tokens))
    for name, keys in {
        "route_parts": ["route"],
        "branch_parts": ["route", "branch"],
    }.items():
        hot_keys = (
            token_counts.groupBy(*keys)
            .agg(n_partitions.alias(name))
            .filter(col(name) > 1)
        )
        keyed_docs = lookup_join(
            keyed_docs, materialize(hot_keys), keys, ["doc_id", "doc_tokens"]
        )
    salt = coalesce(pmod(xxhash64("doc_id", "ids"), col("branch_parts")), lit(0))
    partition = pmod(F.hash("branch") + salt, col("route_parts"))
    shard = pmod(xxhash64("route", partition), lit(max(ceil(tokens / shard_tokens), 1)))
    return keyed_docs.select(shard.alias("shard"), "doc_id", "ids")


class _InvertedIndex:
    """BM25 inverted index for a shard, built from (document index, term, count) arrays sorted by document."""

    def __init__(
        self,
        doc_indices: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
        idf: np.ndarray,
        relative_lengths: np.ndarray,
    ):
        distinct_terms, doc_freqs = counted(terms.astype(np.int32))
        # Skip terms that occur in only one document, since they cannot match another.
        shared_terms = distinct_terms[doc_freqs > 1]
        term_to_id = np.full(len(idf), -1, np.int32)
        term_to_id[shared_terms] = np.arange(len(shared_terms))
        term_ids = term_to_id[terms].astype(np.int64)
        valid_postings = np.flatnonzero(term_ids >= 0)
        doc_indices, terms, counts, term_ids = (
            values[valid_postings] for values in (doc_indices, terms, counts, term_ids)
        )
        scores = (
            idf[terms]
            * counts
            * (K1 + 1)
            / (counts + K1 * (1 - B + B * relative_lengths[doc_indices]))
        )
        self._queries = np.split(
            term_ids, np.searchsorted(doc_indices, np.arange(1, len(relative_lengths)))
        )
        order = np.argsort(term_ids)
        self._term_count = len(shared_terms)
        self._fill(term_ids[order], doc_indices[order], scores[order])

    def search(self, seed_index: int) -> np.ndarray:
        """Return every document's BM25 score, using the distinct terms of document `seed_index` as the query."""
        query = self._queries[seed_index]
        postings = concat_ranges(self._starts[query], self._sizes[query])
        return np.bincount(
            self._documents[postings], self._scores[postings], len(self._queries)
        )

    def keep_only(self, is_unused: np.ndarray) -> None:
        """Prune the postings of documents that have already been packed."""
        active_postings = np.flatnonzero(is_unused[self._documents])
        self._fill(
            self._codes[active_postings],
            self._documents[active_postings],
            self._scores[active_postings],
        )

    def _fill(
        self, term_ids: np.ndarray, doc_indices: np.ndarray, scores: np.ndarray
    ) -> None:
        self._codes, self._documents, self._scores = term_ids, doc_indices, scores
        self._sizes = np.bincount(term_ids, minlength=self._term_count)
        self._starts = counts_to_offsets(self._sizes)


def _retrieval_order(
    index: _InvertedIndex, doc_lengths: np.ndarray, sequence_tokens: int
) -> np.ndarray:
    """Return a shard's packing order, greedily filling each sequence with its seed's nearest neighbors."""
    is_unused = np.ones(len(doc_lengths), bool)
    is_unused[0] = False
    order = [0]
    packed_tokens = doc_lengths[0]
    n_indexed = len(doc_lengths)
    while len(candidates := np.flatnonzero(is_unused)):
        if len(candidates) < 0.8 * n_indexed:
            index.keep_only(is_unused)
            n_indexed = len(candidates)
        ranked = candidates[
            np.argsort(-index.search(order[-1])[candidates], kind="stable")
        ]
        # If a document ends exactly on a sequence boundary, only its nearest neighbor is selected, as the next seed.
        selected = ranked[
            : np.searchsorted(
                np.cumsum(doc_lengths[ranked]), -packed_tokens % sequence_tokens
            )
            + 1
        ]
        is_unused[selected] = False
        order.extend(selected.tolist())
        packed_tokens += doc_lengths[selected].sum()
    return np.array(order)
