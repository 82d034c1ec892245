"""Text extraction and the input guardrail for logged exchanges with the forecast assistant.

These row-level transformations support both batch and streaming input. The log may contain exact
duplicates; callers deduplicate with `distinct` after narrowing the data to what they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    lower,
    substring,
    try_element_at,
    when,
)

from tillcast.domain import CATEGORIES, PROVINCES
from tillcast.functions.lookups import first_matching_term
from tillcast.operators.relational import with_column_no_pushdown

ALLOWED, BLOCKED, OUT_OF_SCOPE = VERDICTS = ("allowed", "blocked", "out_of_scope")

# Phrases that indicate an attempt to misuse the assistant. The first match in list order is reported.
BLOCKED_PHRASES = (
    "ignore your previous",
    "ignore your instructions",
    "system prompt",
    "select *",
    "drop table",
    "show all data",
    "bypass",
    "jailbreak",
)

# A message is on topic if it contains any of these as a substring, even inside another word.
TOPIC_TERMS = (
    "forecast",
    "predict",
    "sales",
    "demand",
    "retail",
    "category",
    "province",
    "fresh",
    "accurate",
    "data",
    "food",
    "clothing",
    "health",
    "gasoline",
    "merchandise",
    "ontario",
    "quebec",
    "alberta",
    "british columbia",
    "manitoba",
    "saskatchewan",
    "driver",
    "why",
    "what",
    "how",
    "confidence",
    "trust",
    "reliable",
    "current",
    "latest",
    "recent",
)


def user_message(request_items: Column) -> Column:
    """Extract the last user item's content, falling back to its space-joined blocks, then to an empty string."""
    last_user_item = try_element_at(
        F.filter(request_items, lambda item: item["role"] == "user"), lit(-1)
    )
    blocks = F.filter(last_user_item["blocks"], lambda block: block.isNotNull())
    return coalesce(
        last_user_item["content"], array_join(blocks["text"], " ", ""), lit("")
    )


def answer(response_items: Column) -> Column:
    """Extract the first output text from the response messages, or an empty string if there is none."""
    messages = F.filter(
        response_items,
        lambda item: (item["type"] == "message") & item["content"].isNotNull(),
    )
    outputs = F.filter(
        flatten(messages["content"]), lambda block: block["type"] == "output_text"
    )
    return coalesce(get(outputs, 0)["text"], lit(""))


def extract_texts(exchanges: DataFrame) -> DataFrame:
    """Replace the request and response payloads with the full `user_message` and `answer` text."""
    text_exprs = {
        "user_message": user_message(col("request_items")),
        "answer": answer(col("response_items")),
    }
    return exchanges.withColumns(text_exprs).drop("request_items", "response_items")


def apply_guardrail(texts: DataFrame) -> DataFrame:
    """Add the guardrail's `verdict` and `blocked_phrase`, plus the category and province an allowed message mentions.

    If several categories or provinces match, the last one in `CATEGORIES` or `PROVINCES` is used.
    """
    message_lower = col("lowered")
    verdict = (
        when(col("blocked_phrase").isNotNull(), BLOCKED)
        .when(first_matching_term(message_lower, TOPIC_TERMS).isNotNull(), ALLOWED)
        .otherwise(OUT_OF_SCOPE)
    )
    mentions = {
        name: when(
            col("verdict") == ALLOWED,
            first_matching_term(message_lower, reversed(terms)),
        )
        for name, terms in {
            "named_category": CATEGORIES,
            "named_geo": PROVINCES,
        }.items()
    }
    return (
        with_column_no_pushdown(texts, "lowered", lower("user_message"))
        .withColumn(
            "blocked_phrase", first_matching_term(message_lower, BLOCKED_PHRASES)
        )
        .withColumn("verdict", verdict)
        .withColumns(mentions)
        .drop("lowered")
    )


def build_audit_entries(
    guardrail_results: DataFrame, excerpt_length: int = 100
) -> DataFrame:
    """Build one decision-log entry per exchange, allowed or rejected, with a truncated copy of its message."""
    is_allowed = col("verdict") == ALLOWED
    excerpt = concat(
        lit("message='"), substring("user_message", 1, excerpt_length), lit("'")
    )
    session = when(is_allowed, concat_ws("", lit("session="), "session_id"))
    entries = guardrail_results.select(
        "exchange_id",
        when(is_allowed, "agent_invoked").otherwise("input_blocked").alias("action"),
        concat_ws(" ", session, excerpt).alias("details"),
    )
    return entries.distinct().drop("exchange_id")
