"""Tests for quality metrics against a pure-Python reference, and for filtering on synthetic hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    write_data_folder,
    make_documents_df,
    make_random_text,
    add_conflicting_columns,
    split_words,
)
from tillcast.llm import queries
from tillcast.llm.quality import (
    PRIOR_WEIGHT_BOUNDS,
    fit_beta_prior,
    evaluate_document_quality,
    filter_documents_by_quality,
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_quality_metrics_match_reference(spark, tmp_path):
    rng = random.Random(4)
    fragments = ["aa ", "aa ", "b🙂 ", "b🙂\n", "\n", "#<\t", " ", "\r\n"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 90))) for _ in range(80)
    ]
    threshold_texts = [
        f"a b c d e {make_random_text(1, filler_count)} a b c d e"
        for filler_count in (39, 40)
    ]
    edge_case_texts = [
        "x " * 5,
        "x " * 6,
        make_random_text(2, 9),
        make_random_text(2, 10),
        LONG_TEXT + LONG_TEXT[:999],
    ]
    rows = [
        *enumerate(random_texts + threshold_texts + edge_case_texts),
        *EDGE_CASE_ROWS,
    ]
    result_df = queries.quality_verdicts(
        spark,
        write_data_folder(
            add_conflicting_columns(make_documents_df(spark, rows)), tmp_path
        ),
    )
    assert collect_multiset(result_df, *result_df.columns[:7]) == Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert result_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_smoothed_failure_rate_rejects_spam_host_but_keeps_small_host(spark):
    host_counts = {f"good{n}.example": (20, n % 4) for n in range(12)} | {
        "spam.example": (40, 38),
        "small.example": (3, 2),
    }
    rows = [
        ("junk" if i < failure_count else make_random_text(i, 30), f"http://{host}/{i}")
        for host, (doc_count, failure_count) in host_counts.items()
        for i in range(doc_count)
    ]
    rows += [("junk", None)] * 50 + [(make_random_text(1, 30), None)]
    verdicts_df = evaluate_document_quality(
        make_documents_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    )
    passing_by_host = {
        row.host: row for row in verdicts_df.filter("NOT failed").collect()
    }
    assert {host for host, row in passing_by_host.items() if not row.kept} == {
        "spam.example"
    }
    assert 0.6 < passing_by_host["spam.example"].host_failure_rate < 38 / 40
    assert (
        0
        < passing_by_host["good0.example"].host_failure_rate
        < passing_by_host["small.example"].host_failure_rate
        < 0.6
    )


def test_fit_beta_prior_recovers_parameters_from_sampled_hosts():
    rng = np.random.default_rng(5)
    doc_counts = rng.integers(1, 60, 50_000)
    failure_rates = (
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))) / doc_counts
    )
    assert fit_beta_prior(
        failure_rates.mean(), failure_rates.var(), (1 / doc_counts).mean()
    ) == pytest.approx((0.2, 10), rel=0.1)
    assert (
        fit_beta_prior(0.3, 0.0, 0.1)
        == fit_beta_prior(0.3, 0.21, 1.0)
        == (0.3, PRIOR_WEIGHT_BOUNDS[1])
    )


def test_filter_returns_passing_rows_unchanged(spark):
    symbol_heavy_text = make_random_text(1, 40).replace(" ", " | ")
    duplicate_lines_text = "\n".join(
        f"menu\n{make_random_text(n, 6)}\nmenu\nhome" for n in range(5)
    )
    failing_rows = [
        (1, symbol_heavy_text),
        (2, duplicate_lines_text),
        (3, " ".join(make_random_text(n, 9).replace(" ", "") for n in range(12))),
        (905, "short"),
    ]
    passing_rows = [row for row in EDGE_CASE_ROWS if len(split_words(row[1])) >= 10]
    filtered_df = filter_documents_by_quality(
        add_conflicting_columns(make_documents_df(spark, failing_rows + EDGE_CASE_ROWS))
    )
    assert_same_rows(
        filtered_df, add_conflicting_columns(make_documents_df(spark, passing_rows))
    )
    assert filter_documents_by_quality(make_documents_df(spark, [])).isEmpty()
