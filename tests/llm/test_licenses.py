"""Tests for license scanning: suffix automaton vs. brute-force search, and modified notices in synthetic documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    write_data_folder,
    make_documents_df,
    lower_ascii,
    make_random_text,
    add_conflicting_columns,
)
from tillcast.llm import queries
from tillcast.llm.license_texts import (
    COMMON_LICENSE_NAMES,
    LICENSE_NAMES,
    LICENSE_NOTICES,
)
from tillcast.llm.licenses import SuffixAutomaton, scan_licenses


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=9), min_size=1, max_size=4),
    st.text("abcd", max_size=25),
)
def test_matching_statistics_agree_with_brute_force_search(templates, text):
    automaton = SuffixAutomaton(templates)
    positions = [pos for pos, token in enumerate(text) if token in "".join(templates)]
    for stop, state, length in automaton.matching_statistics(
        positions, [text[pos] for pos in positions]
    ):
        longest_match = next(
            text[start:stop]
            for start in range(stop)
            if any(text[start:stop] in template for template in templates)
        )
        ends = [
            (i, end)
            for i, template in enumerate(templates)
            for end in range(len(template) + 1)
            if template[:end].endswith(longest_match)
        ]
        assert (length, sorted(automaton.ends[state])) == (len(longest_match), ends)


def reference_base_columns(rows):
    expected = Counter()
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        names = [(name.split(), label) for name, label in COMMON_LICENSE_NAMES.items()]
        matches = {
            i: label
            for name, label in names
            for i in range(len(words))
            if words[i : i + len(name)] == name
        }
        labels = ",".join(sorted(set(matches.values())))
        expected[
            doc_id,
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
        ] += 1
    return expected


def test_finds_all_occurrences_of_common_license_names(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "GNU General",
        "public",
        "License,",
        "CC-BY",
        "cc",
        "by",
        "MIT",
        "Apache",
        "licenses",
        "é",
        "mit_license",
    ]
    fuzz_texts = [" ".join(rng.choices(fragments, k=40)) for _ in range(40)]
    rows = [
        *enumerate(
            [
                *fuzz_texts,
                "gnu general\npublic LICENSE",
                "mit\u00a0license",
                f"{LONG_TEXT} cc by",
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    result = queries.license_scan(
        spark,
        write_data_folder(
            add_conflicting_columns(make_documents_df(spark, rows)), tmp_path
        ),
    )
    assert collect_multiset(result, *result.columns[:6]) == reference_base_columns(rows)
    for row in result.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == (0.5 if row.labels else 0)


def test_finds_common_license_name_inside_longer_notice_match(spark, tmp_path):
    sentences = [
        "Licensed under the Apache License, Version 2.0.",
        "This work is licensed under the GNU General Public License, version 3.",
    ]
    rows = list(enumerate([*sentences, *LICENSE_NOTICES.values()]))
    result = queries.license_scan(
        spark, write_data_folder(make_documents_df(spark, rows), tmp_path)
    )
    assert collect_multiset(result, *result.columns[:6]) == reference_base_columns(rows)


def test_finds_license_names_after_article_and_as_suffix_of_longer_name(spark):
    names = {**LICENSE_NAMES, "public license": "public", "license": "any"}
    rows = scan_licenses(
        make_documents_df(spark, enumerate(f"under the {name}" for name in names)),
        names,
    ).collect()
    matches_by_name = {
        list(names)[row.doc_id]: [match.name for match in row.matches] for row in rows
    }
    assert all(name in matches_by_name[name] for name in names)
    assert matches_by_name["mozilla public license"] == [
        "mozilla public license",
        "public license",
        "license",
    ]
    assert matches_by_name["license"] == ["license"]


def test_long_matches_are_chained_across_edits(spark):
    mit = LICENSE_NOTICES["mit"]
    modified_mit = (
        mit.replace("any person", "each and every made-up customer")
        .replace("merge, publish,", "")
        .upper()
    )
    texts = {
        1: f"{make_random_text(1, 30)} {mit} {make_random_text(2, 30)}",
        2: modified_mit.replace("\n", "\n # "),
        3: " ".join(mit.split()[:20]),
        4: LICENSE_NOTICES["lgpl"],
        5: f" {make_random_text(3, 40)} ".join(
            " ".join(mit.split()[start : start + 20]) for start in range(0, 100, 20)
        ),
        6: LICENSE_NOTICES["bsd"] + LICENSE_NOTICES["isc"] + LICENSE_NOTICES["bsd"],
    }
    rows = {
        row.doc_id: row
        for row in scan_licenses(make_documents_df(spark, texts.items())).collect()
    }
    assert rows[1].matches == [(30, rows[1].n_words - 60, "mit", None, 1.0)]
    assert rows[2].labels == ["mit"] and 0.9 < rows[2].score < 1
    assert rows[3].labels == rows[5].labels == []
    assert rows[4].labels == ["lgpl"]
    assert [match.label for match in rows[6].matches] == ["bsd", "isc", "bsd"]


def test_handles_empty_input_and_rejects_license_name_without_words(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(make_documents_df(spark, []), names={"--": "none"})
