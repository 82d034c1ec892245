"""Cuts a batch of texts into the matches of a tokenizer's split pattern: the words within which bytes may merge."""

from __future__ import annotations

import sys
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from tillcast.llm.arrays import pack_binary_column, counts_to_offsets, encode_utf8

# The usual split pattern of byte-level vocabularies, and the endings that it parts from a word with their apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTION_PATTERN = regex.compile("'(?:s|t|re|ve|m|ll|d)")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


class Splitter:
    """A split pattern in a form that can be sent to tasks.

    The usual pattern only asks of what kind neighbouring characters are, which is answered for a whole batch at
    once. Any other pattern is matched text by text.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = pattern
        self._kinds = _build_character_classes() if pattern == SPLIT_PATTERN else None

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The UTF-8 bytes of all matches in some texts, and the offsets of each text's matches; a null has none."""
        decoded = [text.decode(errors="replace") for text in encode_utf8(texts)]
        if self._kinds is None:
            found = [
                [match[0] for match in regex.finditer(self._pattern, text)]
                for text in decoded
            ]
            return pa.array(chain.from_iterable(found), pa.binary()), counts_to_offsets(
                [len(words) for words in found]
            )

        joined = "".join(decoded)
        bounds = counts_to_offsets([len(text) for text in decoded])
        starts = _word_starts(joined, bounds, self._kinds)
        data = np.frombuffer(joined.encode(), np.uint8)
        first_bytes = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        return pack_binary_column(data, first_bytes[starts]), np.searchsorted(
            starts, bounds
        )


def _word_starts(
    joined: str, bounds: np.ndarray, character_kinds: np.ndarray
) -> np.ndarray:
    """Where the matches of the usual pattern start in texts joined at `bounds`, and last where they all end."""
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kinds = character_kinds[points]
    opens = np.zeros(len(points) + 1, bool)
    opens[bounds] = True

    # A word starts where the kind changes. White space gives up its last character; a blank joins the next word.
    changes = (kinds[1:] != kinds[:-1]) & ~opens[1:-1]
    opens[1:-1] |= changes & (points[:-1] != ord(" "))
    opens[:-2] |= changes & (kinds[:-1] == _SPACE)

    apostrophes = np.flatnonzero(opens[:-1] & (points == ord("'")))
    text_ends = bounds[np.searchsorted(bounds, apostrophes, side="right")]
    for start, text_end in zip(apostrophes.tolist(), text_ends.tolist()):
        if ending := _CONTRACTION_PATTERN.match(joined, start, text_end):
            opens[start + 1], opens[ending.end()] = False, True
    return np.flatnonzero(opens)


def _build_character_classes() -> np.ndarray:
    """The kind of every code point, as the pattern's own character classes see it."""
    everything = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    kinds = np.full(len(everything), _OTHER, np.uint8)
    for kind, members in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _SPACE: r"\s+",
    }.items():
        for run in regex.finditer(members, everything):
            kinds[run.start() : run.end()] = kind
    return kinds
