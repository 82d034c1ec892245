"""Tests for boilerplate removal, checked against exact distinct site counts. All sites are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from tests.comparison import assert_same_rows
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    run_duckdb_query,
    add_conflicting_columns,
)
from tillcast.llm import queries
from tillcast.llm.documents import restore_document_columns
from tillcast.llm.line_dedup import remove_boilerplate


def test_counts_distinct_sites_and_preserves_edge_case_rows(spark):
    cases = [
        (1, "menu\n\nlocal\nmenu", "https://www.one.example/a", "\nlocal"),
        (2, "local\n\n menu\r", "ONE.example", "local\n"),
        (3, "menu\n\nlocal", "two.example", "\nlocal"),
        (3, "menu\n\nlocal", "two.example", "\nlocal"),
        (3, "other\nmenu", "two.example", "other"),
        (4, "menu", "three.example", ""),
        (None, "local\nmenu", None, "local"),
        (5, f"menu\n{LONG_TEXT}\nmenu", "", LONG_TEXT),
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, [case[:3] for case in cases] + EDGE_CASE_ROWS)
    )
    result = remove_boilerplate(docs, min_sites=3)
    expected = [
        (doc_id, text, site) for doc_id, _, site, text in cases
    ] + EDGE_CASE_ROWS
    assert_same_rows(
        restore_document_columns(result, docs),
        add_conflicting_columns(make_documents_df(spark, expected)),
    )
    counts = collect_multiset(
        result.filter("doc_id IN (1, -5, 900)"), "doc_id", "n_lines", "n_removed"
    )
    assert sorted(counts) == [(-5, 0, 0), (1, 4, 2), (900, 0, 0)]


def test_keep_first_retains_line_in_first_document(spark):
    rows = [(7, "story\nown", "a"), (3, "story", "b"), (None, "story", "c")]
    result = remove_boilerplate(
        make_documents_df(spark, rows), min_sites=3, keep_first=True
    )
    assert collect_multiset(result, "doc_id", "text") == Counter(
        [(7, "own"), (3, "story"), (None, "")]
    )


def test_exact_counts_correct_low_precision_sketch_near_threshold(spark):
    rng = random.Random(1)
    lines_by_site = defaultdict(list)
    for site_count in (5, 60, *range(190, 211), 500):
        for site in rng.sample(range(600), site_count):
            lines_by_site[site].append(site_count)
    rows = [
        (site, "\n".join(map(str, lines)), f"site{site}")
        for site, lines in lines_by_site.items()
    ]
    result = remove_boilerplate(
        make_documents_df(spark, rows).repartition(5), min_sites=200, sketch_bits=7
    )
    expected = [
        (site, "\n".join(str(site_count) for site_count in lines if site_count < 200))
        for site, lines in lines_by_site.items()
    ]
    assert collect_multiset(result, "doc_id", "text") == Counter(expected)


def test_empty_input_returns_empty_output(spark):
    assert remove_boilerplate(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, small_data):
    expected = run_duckdb_query(
        queries.statement("texts_without_boilerplate"), small_data
    )
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(queries.boilerplate_removal(spark, small_data), expected)
