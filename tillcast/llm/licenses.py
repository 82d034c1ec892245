"""License detection using a word-level generalized suffix automaton built from license names and notices.

A single pass over a text computes its matching statistics: for each word, the longest word sequence ending there
that also occurs in a template. Names must match in full. Long partial matches of a notice are chained in both
text and template order, so a notice is still detected if the copyright holder or a clause has been changed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    lit,
    nvl2,
    sort_array,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillcast.llm.arrays import lookup_indices, split_batches
from tillcast.llm.documents import texts
from tillcast.llm.license_texts import LICENSE_NAMES, LICENSE_NOTICES
from tillcast.llm.words import WordBatch

# Score of a name-only match. A notice match is scored by its coverage.
NAME_MATCH_SCORE = 0.5

# Byte translation table that lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_MATCHES_SCHEMA = "array<struct<first_word: long, n_words: long, label: string, name: string, coverage: double>>"


def scan_licenses(
    docs: DataFrame,
    names: Mapping[str, str] = LICENSE_NAMES,
    notices: Mapping[str, str] = LICENSE_NOTICES,
    min_match: int = 4,
    max_gap: int = 20,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `n_words`, license `matches`, sorted distinct `labels` and a 0-1 `score` for each row.

    `names` maps phrases to labels and `notices` maps labels to notice texts. Case and ASCII punctuation are
    ignored. Each match has a zero-based `first_word`, `n_words`, `label`, `name` (null for a notice) and template
    `coverage`. A notice matches if spans of at least `min_match` words, at most `max_gap` words apart, cover at
    least `min_coverage` of it. When notices overlap, the best match is kept, with ties going to the first.

    Null or empty texts have no words, no matches and a score of 0. Texts are scanned in linear time without
    truncation. Duplicate rows and rows with a null id each produce an output row. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    templates = WordBatch(
        pa.array([*names, *notices.values()], pa.string()), _NORMALIZATION_TABLE
    )
    if not templates.counts.all():
        raise ValueError("every name and notice needs a word")
    encoded = templates.column().dictionary_encode()
    vocabulary = encoded.dictionary
    tokens = encoded.indices.to_pylist()
    automaton = SuffixAutomaton(
        [tokens[start:stop] for start, stop in pairwise(templates.offsets)]
    )
    phrases = list(names)
    labels = [*names.values(), *notices]
    template_lengths = templates.counts.tolist()
    name_ids_by_state = [
        [template_id for template_id in ids if template_id < len(phrases)]
        for ids in automaton.whole_suffixes()
    ]
    matches_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    def find_matches(positions: list[int], token_ids: list[int]) -> list[tuple]:
        matches, long_spans = [], {}
        for stop, state, length in automaton.matching_statistics(positions, token_ids):
            for name_id in name_ids_by_state[state]:
                if length >= template_lengths[name_id]:
                    matches.append(
                        (
                            stop - template_lengths[name_id],
                            template_lengths[name_id],
                            labels[name_id],
                            phrases[name_id],
                            1.0,
                        )
                    )
            if length >= min_match:
                long_spans[stop - length] = (length, state)
        spans = (
            _MatchChain(template_id, start, start + length, end, length)
            for start, (length, state) in long_spans.items()
            for template_id, end in automaton.ends[state]
            if template_id >= len(phrases)
        )
        candidates = [
            chain
            for chain in _chain_matches(spans, max_gap)
            if chain.covered >= min_coverage * template_lengths[chain.template]
        ]
        for template_id, start, stop, _, covered in _drop_overlapping_chains(
            candidates, template_lengths
        ):
            matches.append(
                (
                    start,
                    stop - start,
                    labels[template_id],
                    None,
                    covered / template_lengths[template_id],
                )
            )
        return sorted(matches, key=lambda match: match[:3])

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = WordBatch(batch["text"], _NORMALIZATION_TABLE)
            token_ids = lookup_indices(words.column(), vocabulary)
            positions = np.flatnonzero(token_ids >= 0)
            positions_by_doc = zip(
                np.split(positions, np.searchsorted(positions, words.offsets[1:-1])),
                words.offsets,
            )
            batch_matches = [
                find_matches((indices - offset).tolist(), token_ids[indices].tolist())
                for indices, offset in positions_by_doc
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "matches": pa.array(batch_matches, matches_type),
                }
            )

    scores = transform(
        "matches",
        lambda match: nvl2(match["name"], lit(NAME_MATCH_SCORE), match["coverage"]),
    )
    return (
        texts(docs)
        .mapInArrow(
            scan_batches, f"doc_id long, n_words long, matches {_MATCHES_SCHEMA}"
        )
        .withColumn("labels", sort_array(array_distinct("matches.label")))
        .withColumn("score", coalesce(array_max(scores), lit(0.0)))
    )


class SuffixAutomaton:
    """Linear-size generalized suffix automaton that accepts any contiguous token sequence in the templates.

    State 0 is the initial state. `ends[state]` lists the (template id, end position) pairs where the state's
    substrings occur.
    """

    def __init__(self, templates: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        self._sizes = [len(template) for template in templates]
        self.ends: list[list[tuple[int, int]]] = [[]]
        prefixes = []
        for template_id, template in enumerate(templates):
            state = 0
            for end, token in enumerate(template, 1):
                state = self._extended(state, token)
                prefixes.append((state, template_id, end))
        for state, template_id, end in prefixes:
            while state > 0:
                self.ends[state].append((template_id, end))
                state = self._links[state]

    def matching_statistics(
        self, positions: Sequence[int], tokens: Sequence[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (exclusive end position, state, length) for the longest match ending at each token.

        Gaps in `positions` represent out-of-vocabulary words.
        """
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        state = length = stop = 0
        for position, token in zip(positions, tokens):
            if position != stop:
                state = length = 0
            while token not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state][token]
            length = length + 1
            stop = position + 1
            yield stop, state, length

    def whole_suffixes(self) -> list[list[int]]:
        """Return the ids of templates that are suffixes of each state's longest substring, following suffix links."""
        template_lengths = self._sizes
        lengths = self._lengths
        ids_by_state: list[list[int]] = [[] for _ in self.ends]
        for state in sorted(range(1, len(ids_by_state)), key=lengths.__getitem__):
            exact_matches = [
                template_id
                for template_id, end in self.ends[state]
                if end == template_lengths[template_id] == lengths[state]
            ]
            ids_by_state[state] = exact_matches + ids_by_state[self._links[state]]
        return ids_by_state

    def _extended(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._split_off(state, token)
        new_state = self._new_state(self._lengths[state] + 1, 0, {})
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._split_off(state, token)
        return new_state

    def _split_off(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning the target if needed."""
        target = self._moves[state][token]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._new_state(
            self._lengths[state] + 1, self._links[target], dict(self._moves[target])
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _new_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self._lengths.append(length)
        self._links.append(link)
        self._moves.append(transitions)
        self.ends.append([])
        return len(self._moves) - 1


class _MatchChain(NamedTuple):
    """Word span [`start`, `stop`) of a text that matches `covered` template words up to template position `end`."""

    template: int
    start: int
    stop: int
    end: int
    covered: int


def _chain_matches(spans: Iterator[_MatchChain], max_gap: int) -> Iterator[_MatchChain]:
    """Yield the highest-coverage chain ending at each matched span, in text order."""
    chains_by_template: dict[int, list[_MatchChain]] = defaultdict(list)
    for span in spans:
        predecessors = [
            chain
            for chain in chains_by_template[span.template]
            if span.start - chain.stop <= max_gap
        ]
        best = span
        for chain in predecessors:
            gain = min(span.covered, span.end - chain.end, span.stop - chain.stop)
            if (
                gain > 0
                and span.end - span.covered - chain.end <= max_gap
                and chain.covered + gain > best.covered
            ):
                best = span._replace(start=chain.start, covered=chain.covered + gain)
        chains_by_template[span.template] = [*predecessors, best]
        yield best


def _drop_overlapping_chains(
    chains: list[_MatchChain], template_lengths: Sequence[int]
) -> list[_MatchChain]:
    """Resolve overlaps by keeping the chain with the most matched words, weighted by template coverage."""
    selected: list[_MatchChain] = []
    for chain in sorted(chains, key=lambda chain: chain.start):
        if selected and chain.start < selected[-1].stop:
            selected[-1] = max(
                selected[-1],
                chain,
                key=lambda candidate: candidate.covered**2
                / template_lengths[candidate.template],
            )
        else:
            selected.append(chain)
    return selected
