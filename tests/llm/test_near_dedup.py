"""Tests for near-duplicate grouping against an all-pairs reference, plus SuperMinHash and connected components."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    make_random_text,
    reference_near_duplicate_groups,
    run_duckdb_query,
    add_conflicting_columns,
)
from tillcast.llm import queries
from tillcast.llm.components import connected_components
from tillcast.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tillcast.llm.superminhash import compute_signatures
from tillcast.sources.schemas import create_literal_df


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_early_termination_does_not_change_signatures():
    elements = np.random.default_rng(1).integers(0, 2**64, 700, np.uint64)
    singleton_signatures = compute_signatures(elements, np.ones(len(elements), int), 32)
    assert (np.sort(singleton_signatures >> 40) == np.arange(32)).all()
    sizes = np.array([2, 0, 5, 40, 653])
    expected = [
        group.min(axis=0, initial=2**64 - 1)
        for group in np.split(singleton_signatures, np.cumsum(sizes)[:-1])
    ]
    assert (compute_signatures(elements, sizes, 32) == np.array(expected)).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(2).integers(0, 2**64, (2000, 40), np.uint64)
    left, right = (
        compute_signatures(subset.ravel(), np.full(2000, 30), 64)
        for subset in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 64


def test_connected_components_on_long_path_and_star_graphs(spark):
    shuffled_nodes = random.Random(3).sample(range(200), 200)
    edges = [
        *pairwise(shuffled_nodes),
        *pairwise(range(200, 300)),
        *((leaf, 999) for leaf in range(300, 600)),
    ]
    edges_df = create_literal_df(
        spark,
        {"node": "bigint", "root": "bigint"},
        [sorted(edge, reverse=True) for edge in edges],
    )
    expected = {
        node: 0 if node < 200 else 200 if node < 300 else 300
        for node in (*range(600), 999)
    }
    assert collect_multiset(connected_components(edges_df), "node", "root") == Counter(
        p for p in expected.items() if p[0] != p[1]
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(3, 85, block_documents=4)],
    ids=["usual", "crowded"],
)
def test_groups_match_all_pairs_reference(spark, request, similarity):
    if similarity != SimilarityConfig():
        request.getfixturevalue("nothing_broadcast")
    rng = random.Random(4)
    base_text = make_random_text(1, 100)
    shared_passage = make_random_text(2, 80)
    texts = [apply_random_edits(base_text, rng, rng.randint(1, 4)) for _ in range(70)]
    texts += [
        f"{shared_passage} {make_random_text(10 + i, rng.randint(4, 40))}"
        for i in range(70)
    ]
    texts += [apply_random_edits(text, rng, 1) for text in rng.sample(texts, 40)] + [
        make_random_text(3, 100)
    ] * 20
    for _ in range(15):
        texts.append(apply_random_edits(texts[-1], rng, 1))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = group_near_duplicates(make_documents_df(spark, rows), similarity)
    assert collect_multiset(result, *result.columns) == reference_near_duplicate_groups(
        rows, similarity.shingle_words, similarity.percent
    )


def test_threshold_is_inclusive_and_edge_cases_are_handled(spark):
    boundary_rows = [
        (1, make_random_text(1, 102)),
        (2, make_random_text(1, 87)),
        (3, make_random_text(2, 102)),
        (4, make_random_text(2, 86)),
    ]
    extra_rows = [
        (5, "ONE"),
        (6, "one two"),
        (7, "One\ntwo "),
        (8, "É"),
        (9, "é"),
        (10, ""),
        (11, f"{LONG_TEXT} more"),
    ]
    rows = [
        *boundary_rows,
        *extra_rows,
        (905, "0 is the lesser text"),
        (12, make_random_text(906, 60)),
        *EDGE_CASE_ROWS,
    ]
    result = group_near_duplicates(
        add_conflicting_columns(make_documents_df(spark, rows)), SimilarityConfig(3, 85)
    )
    expected = reference_near_duplicate_groups(
        [row for row in rows if row[0] is not None], 3, 85
    )
    assert {(2, 85, 1, False), (4, 84, 4, True)} <= set(expected)
    assert collect_multiset(result, *result.columns) == expected + Counter(
        [(None, 58, None, True), (None, 0, None, True)]
    )


def test_keeps_one_unmodified_document_per_group(spark):
    deduped_df = drop_near_duplicates(
        add_conflicting_columns(
            make_documents_df(
                spark, [*EDGE_CASE_ROWS, (999, make_random_text(905, 58))]
            )
        )
    )
    assert_same_rows(
        deduped_df,
        add_conflicting_columns(
            make_documents_df(spark, dict.fromkeys(EDGE_CASE_ROWS))
        ),
    )
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, small_data):
    expected = run_duckdb_query(
        queries.statement("similar_document_groups"), small_data
    )
    assert_same_rows(queries.near_duplicate_groups(spark, small_data), expected)
