"""Queries over the forecast assistant's logs: messages, sessions, tool calls and graded answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import answers, grading, sessions, tool_calls
from tillcast.plans import assistant
from tillcast.queries.dataset import Dataset
from tillcast.sources import tables
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming import assistant as assistant_stream


def extract_message_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the user message and assistant answer from each logged exchange."""
    texts = Dataset(spark, folder).texts
    return texts.select(
        "exchange_id", "session_id", "sent_at", "user_message", "answer"
    ).distinct()


def screen_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each message as blocked, out of scope or allowed using the input guardrail."""
    return (
        Dataset(spark, folder)
        .screened.select("exchange_id", "verdict", "blocked_phrase")
        .distinct()
    )


def log_agent_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Log each accepted or rejected message and return the decision log."""
    warehouse = Warehouse.temporary(spark)
    assistant.log_messages(warehouse, Dataset(spark, folder).table("agent_exchanges"))
    return warehouse.read(tables.DECISION_LOG)


def session_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category and province mentioned in each message, plus those forward-filled from earlier turns."""
    return sessions.forward_fill_context(Dataset(spark, folder).screened)


def session_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the conversation history available to the assistant before each accepted message."""
    return sessions.build_histories(Dataset(spark, folder).screened)


def session_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated accepted turns, numbered per session, with no limit on session length."""
    return sessions.number_turns(Dataset(spark, folder).screened)


def stream_session_state(spark: SparkSession, folder: str) -> DataFrame:
    """Track each session's latest category, province and guardrail counts with a streaming query."""
    warehouse = Warehouse.temporary(spark)
    assistant_stream.track_sessions(
        Dataset(spark, folder).stream("agent_exchanges"), warehouse
    )
    return assistant_stream.get_current_sessions(warehouse)


def extract_tool_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Parse tool calls that the assistant emitted as plain text instead of invoking."""
    return tool_calls.parse_inline_calls(Dataset(spark, folder).texts)


def audit_tool_args(spark: SparkSession, folder: str) -> DataFrame:
    """Check each tool call for unknown tools and hallucinated arguments, and log the latter."""
    return assistant.audit_calls(
        Warehouse.temporary(spark), Dataset(spark, folder).table("tool_calls")
    )


def log_tool_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each tool call into the audit table exactly once and return the table."""
    warehouse = Warehouse.temporary(spark)
    assistant_stream.log_calls(Dataset(spark, folder).stream("tool_calls"), warehouse)
    return warehouse.read(tables.TOOL_CALL_LOG, optional=True)


def latest_row_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest feature row for each forecast request, or the reason the lookup failed."""
    dataset = Dataset(spark, folder)
    return answers.lookup_latest_features(dataset.table("tool_calls"), dataset.gold)


def answer_forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the forecast, error band, confidence and top features for each forecast request."""
    dataset = Dataset(spark, folder, store_gold=True)
    return answers.build_forecast_responses(
        dataset.table("tool_calls"),
        dataset.gold,
        dataset.champion,
        dataset.accuracy,
        dataset.importance,
    )


def answer_explain_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requested category's top five features for each explanation request."""
    dataset = Dataset(spark, folder)
    return answers.build_explanation_responses(
        dataset.table("tool_calls"), dataset.importance
    )


def answer_freshness_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest silver and gold months and their ages, using data pulled before each freshness request's date."""
    dataset = Dataset(spark, folder)
    return answers.build_freshness_responses(
        dataset.table("tool_calls"), dataset.retail_in_scope()
    )


def accuracy_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest runs' errors and the category's current error for each accuracy request."""
    dataset = Dataset(spark, folder)
    return answers.build_accuracy_responses(
        dataset.table("tool_calls"), dataset.table("model_runs"), dataset.accuracy
    )


def compare_to_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model's improvement over the seasonal naive baseline for each comparison request."""
    dataset = Dataset(spark, folder)
    return answers.build_baseline_responses(
        dataset.table("tool_calls"), dataset.table("model_runs"), dataset.accuracy
    )


def grade_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Grade logged answers against required and forbidden phrases."""
    dataset = Dataset(spark, folder)
    return grading.grade_phrase_answers(dataset.texts, dataset.table("eval_cases"))


def grade_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Grade logged answers on whether their first amount in billions is within the expected range."""
    dataset = Dataset(spark, folder)
    return grading.grade_amount_answers(dataset.texts, dataset.table("eval_cases"))


def evaluate_agent_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Grade each logged answer to an evaluation case and write the results."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, folder)
    assistant.evaluate_answers(
        warehouse, dataset.table("agent_exchanges"), dataset.table("eval_cases")
    )
    return warehouse.read(tables.EVAL_RESULTS)


def eval_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the assistant's pass rate per evaluation tier."""
    dataset = Dataset(spark, folder)
    return grading.compute_pass_rates(
        grading.grade_answers(dataset.texts, dataset.table("eval_cases"))
    )
