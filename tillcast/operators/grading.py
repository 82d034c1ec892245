"""Grade the assistant's logged answers against evaluation cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lower,
    regexp_extract,
    size,
    substring,
    when,
)

from tillcast.functions.lookups import lookup
from tillcast.functions.numeric import round_half_up
from tillcast.operators.relational import lookup_join
from tillcast.sources import schemas

PHRASE_TIERS = ("1", "2")
AMOUNT_TIER = "1b"
STORED_ANSWER_LENGTH = 500

# Matches dollar amounts in billions: `$2.5B` or `$2.5 billions`, but not `$2Bn`.
_BILLIONS_PATTERN = r"(?i)\$([0-9]++(?:\.[0-9]*+)?)\s*+(?:billion|b(?![\p{L}\p{N}_]))"

_AMOUNT_NOTES = {
    "no_amount": "The amount in billions is missing.",
    "within": "The amount is within the expected range.",
    "outside": "The amount is outside the expected range.",
}


def grade_phrase_answers(texts: DataFrame, cases: DataFrame) -> DataFrame:
    """Grade phrase-tier answers, listing any required phrases missing and any forbidden phrases found."""
    graded = _check_phrases(
        _join_eval_cases(texts, cases.filter(col("tier").isin(*PHRASE_TIERS)))
    )
    return graded.select(
        "exchange_id",
        "case_id",
        "tier",
        "missing_phrases",
        "found_phrases",
        _phrases_pass().alias("passed"),
    )


def grade_amount_answers(texts: DataFrame, cases: DataFrame) -> DataFrame:
    """Grade amount-tier answers by checking the first amount in billions against the expected range."""
    graded = _check_amount(
        _join_eval_cases(texts, cases.filter(col("tier") == AMOUNT_TIER))
    )
    return graded.select(
        "exchange_id", "case_id", "amount", "verdict", _amount_passes().alias("passed")
    )


def grade_answers(texts: DataFrame, cases: DataFrame) -> DataFrame:
    """Grade every answer to an evaluation case. Answers are graded in full, then truncated for storage."""
    is_amount_tier = col("tier") == AMOUNT_TIER
    result_exprs = {
        "answer": substring("answer", 1, STORED_ANSWER_LENGTH),
        "passed": when(is_amount_tier, _amount_passes()).otherwise(_phrases_pass()),
        "note": when(is_amount_tier, lookup(col("verdict"), _AMOUNT_NOTES)).otherwise(
            ""
        ),
    }
    return (
        _check_amount(_check_phrases(_join_eval_cases(texts, cases)))
        .withColumns(result_exprs)
        .select(*schemas.EVAL_RESULT)
    )


def compute_pass_rates(results: DataFrame) -> DataFrame:
    """Compute the passed count, total count and pass rate per tier."""
    counts = results.groupBy("tier").agg(
        count_if("passed").alias("passed"), count("*").alias("total")
    )
    return counts.withColumn(
        "pass_pct", round_half_up(100 * col("passed") / col("total"), 1)
    )


def _join_eval_cases(texts: DataFrame, cases: DataFrame) -> DataFrame:
    answers = (
        texts.filter(col("case_id").isNotNull())
        .select("exchange_id", "case_id", "answer")
        .distinct()
    )
    return lookup_join(answers, cases, ["case_id"], spread_by=["exchange_id"]).filter(
        col("tier").isNotNull()
    )


def _check_phrases(answers: DataFrame) -> DataFrame:
    def filter_phrases(column: str, present: bool) -> Column:
        phrases = coalesce(col(column), array())
        return F.filter(
            phrases, lambda phrase: col("lowered").contains(lower(phrase)) == present
        )

    violations = {
        "missing_phrases": filter_phrases("required", False),
        "found_phrases": filter_phrases("forbidden", True),
    }
    return answers.withColumn("lowered", lower("answer")).withColumns(violations)


def _check_amount(answers: DataFrame) -> DataFrame:
    amount = col("amount")
    verdict = (
        when(amount.isNull(), "no_amount")
        .when(amount.between(col("expected_low"), col("expected_high")), "within")
        .otherwise("outside")
    )
    parsed_amount = regexp_extract("answer", _BILLIONS_PATTERN, 1).try_cast("double")
    return answers.withColumn("amount", parsed_amount).withColumn("verdict", verdict)


def _phrases_pass() -> Column:
    return size("missing_phrases") + size("found_phrases") == 0


def _amount_passes() -> Column:
    return col("verdict") == "within"
