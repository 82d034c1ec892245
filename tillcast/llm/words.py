"""Whitespace tokenization and word n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillcast.llm.arrays import (
    pack_binary_column,
    mix64,
    counts_to_offsets,
    concat_ranges,
    encode_utf8,
)

# Byte translation table that lowercases only A to Z.
ASCII_LOWER = bytes(range(256)).lower()

# Odd multipliers of two independent polynomial hashes.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

# Hashing is vectorized in 8-byte chunks for words up to this length; the rare longer ones are hashed individually.
_SHORT_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class WordBatch:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch.

    Word `i` is `raw[starts[i]:stops[i]]`; text `t` has the words from `offsets[t]` up to `offsets[t + 1]`.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, translation_table: bytes | None = None
    ):
        encoded_texts = encode_utf8(texts)
        self.raw = b" ".join([b"", *encoded_texts, b" " * 8]).translate(
            translation_table
        )
        self._text_starts = (
            counts_to_offsets([len(text) + 1 for text in encoded_texts]) + 1
        )
        data = np.frombuffer(self.raw, np.uint8)
        self._inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self.starts = boundaries[::2]
        self.stops = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.offsets)
        self._hashes: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.starts)

    def column(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return pack_binary_column(
            np.frombuffer(self.raw, np.uint8)[self._inside],
            counts_to_offsets(self.stops - self.starts),
        )

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def windows(self, ngram_size: int) -> np.ndarray:
        """Return the starting word index of every n-gram that does not cross a text boundary."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )

    def hash_runs(
        self,
        word_indices: np.ndarray,
        ngram_size: int | np.ndarray,
        base: int = HASH_BASES[0],
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of the n-gram starting at each index. Cost is independent of `ngram_size`."""
        powers = np.cumprod(np.full(len(self), base, np.uint64))
        inverses = np.cumprod(np.full(len(self), pow(base, -1, 2**64), np.uint64))
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self._word_hashes() * powers, out=prefix_sums[1:])
        return mix64(
            (prefix_sums[word_indices + ngram_size] - prefix_sums[word_indices])
            * inverses[word_indices]
        )

    def text_without(self, text_index: int, spans: Iterable[tuple[int, int]]) -> bytes:
        """Remove sorted word spans from a text. Of the two gaps around a span, keep the one with more newlines."""
        cursor = self._text_starts[text_index]
        end = self._text_starts[text_index + 1] - 1
        parts = []
        for start, stop in spans:
            has_prev_word = start > self.offsets[text_index]
            has_next_word = stop < self.offsets[text_index + 1]
            cut_start = self.stops[start - 1] if has_prev_word else cursor
            cut_end = self.starts[stop] if has_next_word else end
            parts.append(self.raw[cursor:cut_start])
            if has_prev_word and has_next_word:
                gaps = (
                    self.raw[cut_start : self.starts[start]],
                    self.raw[self.stops[stop - 1] : cut_end],
                )
                parts.append(max(gaps, key=lambda gap: gap.count(b"\n")))
            cursor = cut_end
        return b"".join([*parts, self.raw[cursor:end]])

    def _word_hashes(self) -> np.ndarray:
        if self._hashes is None:
            uint64_view = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
            lengths = self.stops - self.starts
            hashes = lengths.astype(np.uint64) * HASH_BASES[0]
            pending = slice(None)
            for offset in range(0, _SHORT_WORD_BYTES, 8):
                chunk = (
                    uint64_view[self.starts[pending] + offset]
                    & _PREFIX_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
                )
                hashes[pending] = mix64(hashes[pending] ^ chunk)
                pending = np.flatnonzero(lengths > offset + 8)
            for word_index in pending:
                hashes[word_index] = xxh3_64_intdigest(
                    self.raw[self.starts[word_index] : self.stops[word_index]]
                )
            self._hashes = hashes
        return self._hashes
