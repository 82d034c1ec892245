"""Batch tokenization with a `tokenizers` file, and hashing of token ids into search terms."""

from __future__ import annotations

import re
import string
from array import array
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillcast.llm.arrays import (
    unpack_binary_column,
    counted,
    mix64,
    counts_to_offsets,
    encode_utf8,
)
from tillcast.llm.slot_counts import SLOT_BITS
from tillcast.llm.words import WordBatch

# Bit width of a term hash, which bounds the size of any per-term table.
TERM_BITS = SLOT_BITS

# Word cache capacity. When exceeded, the most recently added third (mostly rare words) is evicted.
KNOWN_WORDS = 900_000

# Fast-path candidates are words of these letters (Latin, Greek and Cyrillic) with optional trailing punctuation.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_PUNCTUATION = string.punctuation

_PROBE_TEXT = " It's  a\tprobe,\n12 words: \u00dcber \u0301all. "


class TextEncoding:
    """A serializable tokenizer definition and end-of-text token id, for use in Spark tasks."""

    def __init__(self, path: str, eos_token_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = eos_token_id
        self._known: _ArrowWordCache | None = None
        tokenizer = self._tokenizer()
        vocabulary = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        is_word_end = np.zeros(max(eos_token_id, *vocabulary.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self.terms = TermHasher(is_word_end)
        full_text_ids, *per_word_ids = (
            _ids(tokenizer, text) for text in (_PROBE_TEXT, *_PROBE_TEXT.split())
        )
        self._by_word = bool(suffix) and full_text_ids == list(chain(*per_word_ids))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of a batch and the offsets of each text.

        If the tokenizer marks word ends and drops whitespace, each distinct word is encoded only once.
        """
        if self._known is None:
            self._known = _ArrowWordCache(
                _WordTokenCache(self._tokenizer(), self.terms.id_type)
            )
        ids, offsets = (
            self._encode_words(texts) if self._by_word else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            _ids(self._known.fresh.tokenizer, text.decode(errors="replace"))
            for text in encode_utf8(texts)
        ]
        return np.fromiter(chain(*encoded), self.terms.id_type), counts_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch(texts)
        dict_encoded = words.column().dictionary_encode()
        packed_ids = self._known.ids_of(dict_encoded.dictionary.cast(pa.large_binary()))
        ids, offsets = unpack_binary_column(
            packed_ids.take(dict_encoded.indices), self.terms.id_type
        )
        return ids, offsets[words.offsets]

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class TermHasher:
    """Hashes the words of tokenized texts into terms. Without end-of-word markers, every token is a word."""

    def __init__(self, is_word_end: np.ndarray):
        self.id_type = np.min_scalar_type(len(is_word_end) - 1)
        self._ends_word = is_word_end
        self._hashes = mix64(
            np.arange(1, len(is_word_end) + 1, dtype=np.uint64)
        ).astype(np.uint32)

    def of(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and term hash of every word in order, excluding end-of-text tokens."""
        is_word_end = self._ends_word.take(ids)
        is_word_end[offsets[1:] - 1] = True
        end_indices = np.flatnonzero(is_word_end)
        prefix_sums = np.cumsum(self._hashes.take(ids), dtype=np.uint32)[end_indices]
        word_offsets = np.searchsorted(end_indices, offsets)
        terms = np.delete(
            np.diff(prefix_sums, prepend=np.uint32(0)) >> 32 - TERM_BITS,
            word_offsets[1:] - 1,
        )
        return np.repeat(np.arange(len(offsets) - 1), np.diff(word_offsets) - 1), terms

    def counted(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as arrays of text index, term and count, sorted by text and then term."""
        text_indices, terms = self.of(ids, offsets)
        pairs, counts = counted(text_indices << TERM_BITS | terms)
        return pairs >> TERM_BITS, pairs & 2**TERM_BITS - 1, counts


class _ArrowWordCache:
    """Caches packed token ids by word across batches. Arrow arrays use a fraction of the memory of a dict."""

    def __init__(self, token_cache: _WordTokenCache):
        self.fresh = token_cache
        # Each hash slot holds the index of the last word inserted into it, or 0 (the empty-word sentinel).
        self._places = np.zeros(4 * KNOWN_WORDS, np.int32)
        self._words = self._ids = pa.array([b""], pa.large_binary())

    def ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, encoding and storing any cache misses."""
        if len(self._words) > KNOWN_WORDS:
            num_retained = 2 * KNOWN_WORDS // 3
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
            self._places[self._places >= num_retained] = 0
        words = distinct_words.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, words), np.int64, len(words)) % len(self._places)
        indices = self._places[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(indices), distinct_words).to_numpy(
                zero_copy_only=False
            )
        )
        encoded = pa.array(
            list(map(self.fresh.__getitem__, words[misses])), pa.large_binary()
        )
        self.fresh.clear()
        indices[misses] = self._places[slots[misses]] = len(self._words) + np.arange(
            len(misses)
        )
        self._words = pa.concat_arrays(
            [self._words, distinct_words.take(misses)], pa.system_memory_pool()
        )
        self._ids = pa.concat_arrays([self._ids, encoded], pa.system_memory_pool())
        return self._ids.take(indices)


class _WordTokenCache(dict):
    """Maps each word to its packed token ids, computed on first lookup.

    Normalization and pre-tokenization dominate tokenizer time. If they would only map a word character by
    character and split off its trailing punctuation, a fast path passes it directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        super().__init__()
        self.tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._code = dtype.char
        self._spelling = {}
        for letter in _LETTERS:
            normalized = "".join(self._pieces(letter))
            if self._pieces(f"{letter}a{letter}{letter}") == [
                f"{normalized}a{normalized}{normalized}"
            ]:
                self._spelling[ord(letter)] = normalized
        punctuation = re.escape(
            "".join(
                char for char in _PUNCTUATION if self._pieces(f"a{char}") == ["a", char]
            )
        )
        letters = "".join(map(chr, self._spelling))
        # Words never contain a space; it only keeps the character classes from being empty.
        self._plain = re.compile(f"[ {letters}]+([ {punctuation}]*)").fullmatch
        # Disable the fast path if a matching word could contain an added token, which the model would miss.
        if any(
            self._plain(f" {token.content}")
            for token in tokenizer.get_added_tokens_decoder().values()
        ):
            self._plain = lambda _: None

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if not (match := self._plain(text)):
            ids = array(self._code, _ids(self.tokenizer, text)).tobytes()
        elif match[1]:
            ids = self[word[: -len(match[1])]] + self[word[-len(match[1]) :]]
        else:
            ids = array(
                self._code,
                [token.id for token in self._tokenize(text.translate(self._spelling))],
            ).tobytes()
        self[word] = ids
        return ids

    def _pieces(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    """Encode a single text. Larger batches would use threads that compete with other Spark tasks."""
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
