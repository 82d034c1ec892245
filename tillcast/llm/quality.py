"""Document-level and host-level quality filters, implemented entirely with column expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)

from tillcast.llm.documents import (
    WORD_PATTERN,
    extract_host,
    evaluate_once,
    row_key,
    texts,
    split_on_whitespace,
)
from tillcast.operators.relational import broadcast_if_small, lookup_join
from tillcast.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEATED_NGRAM_SIZE = 5

# Minimum and maximum weight of the prior, as a pseudo-count of documents per host.
PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for a document and its host. The first two are the base rules."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 20
    max_dup_line_percent: int = 50
    mean_word_chars: tuple[int, int] = (2, 20)
    max_host_failure_rate: float = 0.6


def compute_quality_metrics(text: Column) -> Column:
    """Return a struct of quality metrics over the full text. All metrics are 0 for a null text.

    The fields are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_lines` (non-blank lines),
    `n_dup_lines` (non-blank lines that duplicate an earlier one) and `n_repeat_words` (words covered by 5-grams
    that occur more than once).
    """
    text = coalesce(text, lit(""))

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": length(text)
            - length(regexp_replace(text, SYMBOL_PATTERN, "")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        split_on_whitespace(text),
        lambda words: evaluate_once(
            non_blank_lines, lambda lines: build_metrics(words, lines)
        ),
    )


def evaluate_document_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return each row's quality metrics and flags. A row is `kept` unless it fails a rule or its host is rejected.

    Metrics come from `compute_quality_metrics`. `base_failed` covers the two base rules and `failed` covers all
    document rules. `host_failure_rate` and `host_rejected` come from `evaluate_host_quality`, and `row` is the
    join key used by `filter_documents_by_quality`.

    Null or empty texts have no words and fail. Texts are never truncated. Thresholds are inclusive. Rows with a
    null host are checked against the document rules only. Duplicate rows are each counted and get the same
    result, as do rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    n_words = col("n_words")
    min_mean_chars, max_mean_chars = rules.mean_word_chars
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    failed = (
        base_failed
        | (100 * col("n_symbols") > rules.max_symbols_per_100_words * n_words)
        | (100 * col("n_dup_lines") > rules.max_dup_line_percent * col("n_lines"))
        | ~col("word_chars").between(min_mean_chars * n_words, max_mean_chars * n_words)
    )
    texts_df = texts(
        docs, row=row_key(extract_host(source_col)), host=extract_host(source_col)
    )
    metrics_df = texts_df.select(
        "doc_id", "row", "host", inline(array(compute_quality_metrics(col("text"))))
    )
    flagged_df = materialize(
        metrics_df.withColumns({"base_failed": base_failed, "failed": failed})
    )
    hosts_df = evaluate_host_quality(flagged_df, rules.max_host_failure_rate).select(
        "host", "host_failure_rate", "host_rejected"
    )
    joined_df = lookup_join(flagged_df, hosts_df, ["host"], ["row"]).fillna(
        False, "host_rejected"
    )
    return joined_df.withColumn("kept", ~col("failed") & ~col("host_rejected"))


def evaluate_host_quality(flagged_df: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return `documents`, `failures` (rows that `failed`), `host_failure_rate` and `host_rejected` per `host`.

    The rate is shrunk towards the mean using a beta prior fitted to all hosts, so a small host is not rejected
    over a few bad documents. A host is rejected if its smoothed rate exceeds both the threshold and that mean.
    """
    aggregations = F.count("*").alias("documents"), count_if("failed").alias("failures")
    hosts_df = materialize(
        flagged_df.filter(col("host").isNotNull()).groupBy("host").agg(*aggregations)
    )
    observed_rate = col("failures") / col("documents")
    mean, weight = fit_beta_prior(
        *hosts_df.agg(
            avg(observed_rate), var_pop(observed_rate), avg(1 / col("documents"))
        ).first()
    )
    smoothed_rate = F.round(
        (col("failures") + mean * weight) / (col("documents") + weight), 9
    )
    is_rejected = smoothed_rate > greatest(lit(max_failure_rate), F.round(lit(mean), 9))
    return hosts_df.withColumns(
        {"host_failure_rate": smoothed_rate, "host_rejected": is_rejected}
    )


def fit_beta_prior(
    mean: float | None, variance: float | None, sampling_noise: float | None
) -> tuple[float, float]:
    """Estimate the mean and weight (alpha + beta) of a beta prior by the method of moments.

    `mean` and `variance` describe the observed per-host rates. `sampling_noise` is the mean reciprocal of the
    per-host document count: the fraction of the maximum possible variance expected from sampling alone.
    """
    min_weight, max_weight = PRIOR_WEIGHT_BOUNDS
    if not variance or sampling_noise >= 1:
        return mean or 0.0, max_weight
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return mean, (
        min(max(1 / correlation - 1, min_weight), max_weight)
        if correlation > 0
        else max_weight
    )


def filter_documents_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return the rows that `evaluate_document_quality` marks as `kept`, with all columns unchanged."""
    rejected_df = (
        evaluate_document_quality(docs, rules, source_col)
        .filter(~col("kept"))
        .select("row")
        .distinct()
    )
    keyed_df = docs.select(
        row_key(extract_host(source_col)).alias("row"), struct("*").alias("document")
    )
    return keyed_df.join(
        broadcast_if_small(materialize(rejected_df)), "row", "left_anti"
    ).select("document.*")


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Most texts have none, so a cheap hash check skips their sort."""
    starts = sequence(lit(0), size(words) - REPEATED_NGRAM_SIZE)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEATED_NGRAM_SIZE)]

    def build_entry(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("run"), start.alias("start")
        )

    def count_covered_words(entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (entry["run"] == get(entries, index - 1)["run"]) | (
                entry["run"] == get(entries, index + 1)["run"]
            )

        duplicate_starts = F.filter(entries, is_duplicate)["start"]
        positions = flatten(
            transform(
                duplicate_starts,
                lambda start: sequence(start, start + REPEATED_NGRAM_SIZE - 1),
            )
        )
        return size(array_distinct(positions))

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    return (
        when(size(words) <= REPEATED_NGRAM_SIZE, 0)
        .when(size(array_distinct(hashes)) == size(words) - REPEATED_NGRAM_SIZE + 1, 0)
        .otherwise(
            evaluate_once(
                sort_array(transform(starts, build_entry)), count_covered_words
            )
        )
    )
