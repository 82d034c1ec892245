"""Validate the arguments of the assistant's tool calls and parse calls embedded in its answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    format_string,
    inline,
    lit,
    regexp_extract,
    size,
    struct,
    to_json,
    when,
)

from tillcast.functions.arguments import (
    get_argument,
    get_argument_names,
    json_arguments,
    keyword_arguments,
)
from tillcast.functions.lookups import lookup
from tillcast.operators.relational import with_column_no_pushdown

# The assistant's tools and their allowed arguments.
TOOLS = {
    "predict_next_month": ["category", "geo"],
    "explain_prediction": ["category", "geo"],
    "compare_to_baseline": ["category"],
    "get_accuracy_history": ["category", "months"],
    "get_data_freshness": [],
}

ARGS_DROPPED = "args_dropped"

# The two formats language models use for inline tool calls. Both capture the tool name and arguments.
_PLAIN_CALL_PATTERN = r"(?sU)\A\s*+([A-Za-z0-9_]++)\((.*)\)\s*+\z"
_TAGGED_CALL_PATTERN = r"(?s)<function=(\w+)>(.*?)</function>"


def get_tool_requests(calls: DataFrame, tool_name: str) -> DataFrame:
    """Return the distinct calls to a tool, with `category`, `geo` and integer-valued `months` as columns."""
    matching_calls = (
        calls.filter(col("tool_name") == tool_name)
        .select("call_id", "segment_id", "parameters")
        .distinct()
    )
    months = get_argument(col("arguments"), "months")
    return with_column_no_pushdown(
        matching_calls, "arguments", json_arguments(col("parameters"))
    ).select(
        "call_id",
        "segment_id",
        _argument_text("category"),
        _argument_text("geo"),
        # JSON integers can be arbitrarily large; a double is precise enough for comparisons.
        when(months["is_integer"], months["text"].cast("double")).alias("months"),
    )


def audit_arguments(calls: DataFrame) -> DataFrame:
    """Validate each distinct call, returning a verdict and its supported and unsupported argument names."""
    allowed_args = lookup(col("tool_name"), TOOLS)
    arg_names = col("names")
    empty_array = array().cast("array<string>")
    verdict = (
        when(allowed_args.isNull(), "unknown_tool")
        .when(arg_names.isNull(), "bad_json")
        .when(size(array_except(arg_names, allowed_args)) > 0, ARGS_DROPPED)
        .otherwise("ok")
    )
    deduplicated = calls.select("call_id", "tool_name", "parameters").distinct()
    return deduplicated.withColumn(
        "names", get_argument_names(json_arguments(col("parameters")))
    ).select(
        "call_id",
        "tool_name",
        verdict.alias("verdict"),
        coalesce(array_intersect(arg_names, allowed_args), empty_array).alias(
            "kept_args"
        ),
        coalesce(array_except(arg_names, allowed_args), empty_array).alias(
            "dropped_args"
        ),
    )


def build_dropped_argument_entries(audit: DataFrame) -> DataFrame:
    """Build a decision log entry for each audited call with dropped arguments."""
    details = format_string(
        "call=%s tool=%s dropped=%s", "call_id", "tool_name", to_json("dropped_args")
    )
    flagged_calls = audit.filter(col("verdict") == ARGS_DROPPED)
    return flagged_calls.select(
        lit("invalid_args_dropped").alias("action"), details.alias("details")
    )


def parse_inline_calls(texts: DataFrame) -> DataFrame:
    """Parse calls to known tools from answer text, trying `tool(a="x")` syntax first, then a function tag."""
    answer = col("answer")

    def parse_call(call_format: str, pattern: str, parse_arguments) -> Column:
        tool_name = regexp_extract(answer, pattern, 1)
        arguments = when(
            tool_name.isin(*TOOLS), parse_arguments(regexp_extract(answer, pattern, 2))
        )
        return struct(
            tool_name.alias("tool_name"),
            lit(call_format).alias("call_format"),
            arguments.alias("arguments"),
        )

    candidates = array(
        parse_call("plain", _PLAIN_CALL_PATTERN, keyword_arguments),
        parse_call("tagged", _TAGGED_CALL_PATTERN, json_arguments),
    )
    first_valid = F.slice(
        F.filter(candidates, lambda candidate: candidate["arguments"].isNotNull()), 1, 1
    )
    return (
        texts.filter(answer.rlike("|".join(TOOLS)))
        .select("exchange_id", inline(first_valid))
        .select(
            "exchange_id",
            "tool_name",
            "call_format",
            get_argument_names(col("arguments")).alias("arg_names"),
            *map(_argument_text, ("category", "geo", "months")),
        )
        .distinct()
    )


def _argument_text(name: str) -> Column:
    return get_argument(col("arguments"), name)["text"].alias(name)
