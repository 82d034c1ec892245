"""Tests that batch pre-tokenization matches applying the split regex directly."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tillcast.llm.pattern_words import SPLIT_PATTERN, Splitter

DEFAULT_SPLITTER = Splitter()
FRAGMENTS = [*"''  stmdSa1٣\n\t\u00a0\x1c\x85\x00é店🙂.", "re", "ve", "ll"]
TEXTS = (
    st.none()
    | st.text(max_size=12)
    | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)
)


def split_texts(texts, splitter=DEFAULT_SPLITTER):
    words, offsets = splitter.split(pa.array(texts, pa.string()))
    return [
        [word.decode() for word in words[start:stop].to_pylist()]
        for start, stop in pairwise(offsets)
    ]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXTS, max_size=5))
@example(["it'", "s", "a  ", "b", "", " ", "'ll've'd", " 's", "\n's", "''s", "x'rex"])
def test_split_matches_regex_and_respects_text_boundaries(texts):
    assert split_texts(texts) == [
        regex.findall(SPLIT_PATTERN, text or "") for text in texts
    ]


def test_custom_pattern_with_capture_groups_returns_full_matches():
    assert split_texts(["ab 12345", None, "?"], Splitter(r"(\d){1,3}|[a-z]+")) == [
        ["ab", "123", "45"],
        [],
        [],
    ]
