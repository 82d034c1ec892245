"""Tests for Merkle tree fingerprints: parity with a hashlib reference and edit detection by tree diff."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    make_random_text,
    add_conflicting_columns,
    split_words,
)
from tillcast.llm.fingerprints import (
    compare_versions,
    fingerprint_documents,
    paragraph_similarity,
    locate_edits,
    merkle_tree,
)


def reference_merkle_root(text):
    def hash_node(level, content):
        return sha256(f"{level}:{content}".encode()).hexdigest()

    sections, leaves = [], []
    for line in (text or "").split("\n"):
        leaves.append(hash_node("paragraph", line))
        if leaves[-1][0] in "0123" or not split_words(line):
            sections.append(leaves)
            leaves = []
    return hash_node(
        "root",
        "".join(
            hash_node("section", "".join(section))
            for section in [*sections, leaves]
            if section
        ),
    )


def test_roots_match_reference_and_differ_for_distinct_texts(spark, capsys):
    rows = [
        *enumerate(["a\nb", "a\nb\n", "b\na", "a\n\nb", "ab", "\n"]),
        *EDGE_CASE_ROWS,
    ]
    trees_df = fingerprint_documents(
        add_conflicting_columns(make_documents_df(spark, rows))
    )
    actual = collect_multiset(trees_df, "doc_id", "tree.root")
    assert actual == Counter(
        (doc_id, reference_merkle_root(text)) for doc_id, text in rows
    )
    assert len({root for _, root in actual}) == len({text or "" for _, text in rows})
    trees_df.explain()
    assert not any(map(capsys.readouterr().out.count, ("Exchange", "Python", "Arrow")))


@pytest.mark.parametrize(
    ("one", "other", "share"),
    [
        (None, "", 1),
        ("aaa\nb", "aaa\nb", 1),
        ("aaa\nb", "aaa\nccccc", 8 / 16),
        ("a\na\nb", "a", 4 / 6),
        ("a", "b", 0),
    ],
)
def test_similarity_is_fraction_of_characters_in_shared_paragraphs(
    spark, one, other, share
):
    pair_df = spark.range(1).select(
        *(merkle_tree(lit(text)).alias(name) for name, text in zip("ab", (one, other)))
    )
    assert pair_df.select(paragraph_similarity(col("a"), col("b"))).first()[
        0
    ] == pytest.approx(share)


def test_compares_versions_per_row_and_overwrites_conflicting_columns(spark):
    rows = [
        (1, "aaa\nb", "aaa\nccccc", 7),
        (1, "aaa\nb", "aaa\nccccc", 7),
        (None, None, "", None),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, draft string, fingerprint int"
    )
    result = compare_versions(docs, draft=col("draft"))
    assert collect_multiset(
        result, "doc_id", "fingerprint", "draft_fingerprint", "near_draft"
    ) == {
        (
            1,
            reference_merkle_root("aaa\nb"),
            reference_merkle_root("aaa\nccccc"),
            0.5,
        ): 2,
        (None, reference_merkle_root(""), reference_merkle_root(""), 1.0): 1,
    }
    assert compare_versions(docs.limit(0), draft=col("draft")).isEmpty()


def test_locates_changed_inserted_and_deleted_paragraphs(spark):
    lines = make_random_text(1, 200, line_words=4).split("\n")
    edited_lines = [
        *lines[:3],
        "inserted",
        *lines[3:20],
        "changed",
        *lines[21:40],
        *lines[41:],
    ]
    old_rows = [
        (1, "\n".join(lines)),
        (2, "same"),
        (2, "same"),
        (3, "gone"),
        (5, None),
        (6, "a\nb"),
        (None, "x"),
    ]
    new_rows = [
        (1, "\n".join(edited_lines)),
        (2, "same"),
        (4, "fresh"),
        (5, ""),
        (6, "b\na"),
        (None, "y"),
    ]
    edits_df = locate_edits(
        fingerprint_documents(make_documents_df(spark, old_rows)),
        fingerprint_documents(make_documents_df(spark, new_rows)),
    )
    assert sorted(
        collect_multiset(edits_df, "doc_id", "change", "paragraph").elements()
    ) == [
        *((1, "added", 3), (1, "added", 21), (1, "removed", 20), (1, "removed", 40)),
        *((3, "removed", 0), (4, "added", 0)),
    ]


def test_empty_input_returns_no_trees_or_edits(spark):
    empty_df = fingerprint_documents(make_documents_df(spark, []))
    assert empty_df.isEmpty() and locate_edits(empty_df, empty_df).isEmpty()
