"""Tests for both passage deduplication methods against a brute-force reference that tracks every window."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_random_text,
    run_duckdb_query,
    reference_substring_dedup,
    add_conflicting_columns,
    split_words,
)
from tillcast.llm import queries
from tillcast.llm.documents import restore_document_columns, read_documents
from tillcast.llm.passages import OCCURRENCE_DTYPE, Chunk, unpack_messages
from tillcast.llm.substring_dedup import remove_repeated_substrings
from tillcast.llm.suffix_dedup import remove_repeated_passages

DEDUP_METHODS = {
    "anchors": remove_repeated_substrings,
    "suffixes": remove_repeated_passages,
    "crowded_suffixes": partial(remove_repeated_passages, crowd=3),
}
parametrize_dedup_methods = pytest.mark.parametrize(
    "remove", DEDUP_METHODS.values(), ids=DEDUP_METHODS
)


def summarize_result(result_df):
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in result_df.collect()
    )


@parametrize_dedup_methods
@pytest.mark.parametrize("window", [1, 7, 12])
def test_handles_overlapping_repeats_in_two_word_vocabulary(spark, remove, window):
    rng = random.Random(window)
    doc_ids = rng.sample(range(99), 60)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 60))))
        for doc_id in doc_ids
    ]
    result_df = remove(make_documents_df(spark, rows), window=window, chunk_bytes=1500)
    assert summarize_result(result_df) == Counter(
        reference_substring_dedup(rows, window)
    )


@parametrize_dedup_methods
def test_applies_fifty_word_threshold_at_any_offset_and_handles_edge_cases(
    spark, remove
):
    passage = make_random_text(1, 120).split()
    rows = [(0, make_random_text(0, 7) + " " + " ".join(passage[30:79]))]
    for doc_id in range(1, 60):
        shared_words = passage[doc_id : doc_id + 49 + doc_id % 3]
        rows.append(
            (
                doc_id,
                f"{make_random_text(100 + doc_id, doc_id)}\n{'  '.join(shared_words)} {make_random_text(200 + doc_id, 30)}",
            )
        )
    rows += [
        (70, " ".join(passage)),
        (71, "x " * 200),
        (72, "x " * 50),
        (None, " ".join(passage)),
        *EDGE_CASE_ROWS,
    ]
    rows.append((1000, f"before {LONG_TEXT[-2000:]}"))
    expected = reference_substring_dedup(rows, 50)
    assert {0, 50} < {n_removed for _, _, n_removed, _ in expected}
    assert summarize_result(remove(make_documents_df(spark, rows))) == Counter(expected)


@parametrize_dedup_methods
def test_dedup_preserves_whitespace_and_other_columns(spark, remove):
    rows = [
        (1, "a b c d\np q r"),
        (2, " x\ty a b c d\nz  p q r "),
        (3, "a b c"),
        (4, None),
        (5, "b c d e "),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    result_df = remove(docs, window=3)
    assert result_df.filter("doc_id = 2").first().repeats == [(2, 4, 1), (7, 3, 1)]
    expected_rows = [rows[0], (2, " x\ty\nz"), (3, ""), (4, None), (5, "e ")]
    assert_same_rows(
        restore_document_columns(result_df, docs),
        add_conflicting_columns(make_documents_df(spark, expected_rows)),
    )


@parametrize_dedup_methods
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "remove", [remove_repeated_substrings, remove_repeated_passages]
)
def test_all_passes_share_a_single_scan(spark, small_data, capsys, remove):
    docs = read_documents(spark, small_data)
    result_df = remove(docs)
    assert summarize_result(result_df) == Counter(
        reference_substring_dedup(docs.select("doc_id", "text").collect(), 50)
    )
    result_df.explain()
    assert (
        capsys.readouterr().out.split("== Initial Plan ==")[0].count("FileScan parquet")
        == 1
    )


def test_chunk_emits_frequent_window_only_for_first_and_last_document():
    chunk = Chunk(
        pa.table(
            {"chunk": [0] * 500, "doc_id": np.arange(500), "text": ["a b c"] * 500}
        )
    )
    occurrences, _ = unpack_messages(
        chunk.claims(chunk.windows(3), 3, shards=4), OCCURRENCE_DTYPE
    )
    assert occurrences["doc_id"].tolist() == [0, 499]


def test_query_matches_reference_sql(spark, small_data):
    expected = run_duckdb_query(queries.statement("unrepeated_words"), small_data)
    assert_same_rows(queries.repeated_substrings(spark, small_data), expected)
