"""Tests for assistant log processing. All chat turns and tool calls, including adversarial ones, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import timedelta

import pytest

from tests.builders import (
    BASE_TIMESTAMP,
    make_tool_call,
    make_constant_model,
    make_exchange,
    make_series_rows,
    table,
    collect_sorted_tuples,
)
from tillcast.operators import answers, grading, messages, sessions, tool_calls
from tillcast.operators.features import build_features
from tillcast.plans import assistant
from tillcast.session import changed_settings
from tillcast.sources import schemas, tables


def texts(spark, exchanges):
    return messages.extract_texts(table(spark, schemas.EXCHANGE, exchanges))


def test_extracts_last_user_message_and_first_output_text(spark):
    def make_output(text):
        return {"type": "output_text", "text": text}

    def make_message(*content):
        return {"type": "message", "content": content}

    earlier_item = {"role": "user", "content": "old"}
    blocks = [{"text": "a"}, None, {"text": None}, {"text": "b"}]
    skipped_items = [
        None,
        {"type": "reasoning", "content": [make_output("x")]},
        {"type": "message"},
    ]
    payloads = [
        (
            [earlier_item, None, {"role": "user", "blocks": blocks}, {"role": "User"}],
            None,
        ),
        (
            [earlier_item, {"role": "user"}],
            [make_message(make_output(None), make_output("x"))],
        ),
        (
            [{"role": "user", "content": "", "blocks": blocks}],
            [*skipped_items, make_message(None, make_output(" y "))],
        ),
        (None, []),
    ]
    rows = [
        make_exchange(n, "", request_items=request, response_items=response)
        for n, (request, response) in enumerate(payloads)
    ]
    actual = collect_sorted_tuples(
        texts(spark, rows), "exchange_id", "user_message", "answer"
    )
    assert actual == [(0, "a  b", ""), (1, "", ""), (2, "", " y "), (3, "", "")]


def test_guardrail_matches_literal_substrings_in_full_message(spark):
    cases = {
        "Jailbreak or BYPASS the 445 forecast": ("blocked", "bypass", None, None),
        "x" * 30_000 + "select *": ("blocked", "select *", None, None),
        "hello 445": ("out_of_scope", None, None, None),
        "": ("out_of_scope", None, None, None),
        "show 14580 and 445": ("allowed", None, "458", None),
        "QUEBEC or Ontario?": ("allowed", None, None, "Quebec"),
        "Québec": ("out_of_scope", None, None, None),
    }
    screened_df = messages.apply_guardrail(
        texts(
            spark,
            [
                make_exchange(exchange_id, text)
                for exchange_id, text in enumerate(cases)
            ],
        )
    )
    actual = collect_sorted_tuples(
        screened_df,
        "exchange_id",
        "verdict",
        "blocked_phrase",
        "named_category",
        "named_geo",
    )
    assert [row[1:] for row in actual] == list(cases.values())


@pytest.fixture(scope="module")
def busy_log(spark):
    """Return screened exchanges and a mapping from each to the earlier exchanges in its session.

    The data includes a skewed session, tied timestamps and duplicate rows.
    """
    rng = random.Random(6)
    user_messages = [
        "what now",
        "what now",
        "how so",
        "why 445",
        "457 in Alberta",
        "Quebec",
        "bypass 458",
        "hello Ontari",
    ]
    session_ids = ["busy", "busy", "quiet", None]
    rows = [
        make_exchange(
            exchange_id,
            rng.choice(user_messages),
            f"reply {exchange_id}",
            rng.choice(session_ids),
            rng.randrange(90),
        )
        for exchange_id in range(150)
    ]
    screened_df = messages.apply_guardrail(texts(spark, rows + rows[:30]))
    sorted_rows = sorted(
        set(screened_df.collect()), key=lambda row: (row.sent_at, row.exchange_id)
    )
    return screened_df, {
        row: [
            prior_row
            for prior_row in sorted_rows[:i]
            if row.session_id and prior_row.session_id == row.session_id
        ]
        for i, row in enumerate(sorted_rows)
    }


def flatten_turns(rows):
    pairs = (
        [("user", row.user_message), ("assistant", row.answer)]
        for row in rows
        if row.verdict == "allowed"
    )
    return sum(pairs, [])


@pytest.mark.parametrize("slices", ["1", "7", "30"])
def test_context_and_turn_numbers_are_independent_of_partition_count(
    spark, busy_log, slices
):
    screened_df, prior_by_exchange = busy_log
    partition_conf = {
        "spark.sql.shuffle.partitions": slices,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with changed_settings(spark, partition_conf):
        context_df = sessions.forward_fill_context(screened_df)
        turns_df = sessions.number_turns(screened_df)

    def get_last_non_empty(rows, column):
        return next((row[column] for row in reversed(rows) if row[column]), None)

    assert collect_sorted_tuples(
        context_df, "exchange_id", "context_category", "context_geo"
    ) == sorted(
        (
            row.exchange_id,
            get_last_non_empty(prior_rows, "named_category"),
            get_last_non_empty(prior_rows, "named_geo"),
        )
        for row, prior_rows in prior_by_exchange.items()
    )
    assert collect_sorted_tuples(
        turns_df, "exchange_id", "turn", "role", "text"
    ) == sorted(
        (row.exchange_id, turn_number, *turn)
        for row, prior_rows in prior_by_exchange.items()
        for turn_number, turn in enumerate(
            flatten_turns([row]), start=len(flatten_turns(prior_rows)) + 1
        )
    )


@pytest.mark.parametrize("per_task", [1, 7, 1000])
def test_histories_include_all_prior_allowed_turns(busy_log, per_task):
    screened_df, prior_by_exchange = busy_log
    assert collect_sorted_tuples(
        sessions.build_histories(screened_df, per_task),
        "exchange_id",
        "turn_count",
        "history",
    ) == sorted(
        (row.exchange_id, len(flatten_turns(prior_rows)), flatten_turns(prior_rows))
        for row, prior_rows in prior_by_exchange.items()
        if row.verdict == "allowed"
    )


def test_inline_calls_are_parsed_but_not_executed(spark):
    tagged_call = "<function=get_data_freshness>{}</function>"
    cases = {
        '\n compare_to_baseline(category=445, Geo="a)") ': (
            "plain",
            ["Geo", "category"],
            "445",
        ),
        f"compare_to_baseline(category='{tagged_call}')": (
            "plain",
            ["category"],
            tagged_call,
        ),
        f"compare_to_baseline({tagged_call})": ("tagged", [], None),
        "x" * 30_000
        + '<function=explain_prediction>{\n"category": 4.5}</function>': (
            "tagged",
            ["category"],
            None,
        ),
        "get_data_freshness()": None,
        "compare_to_baseline(category=pick())": None,
        'I call compare_to_baseline(category="445")': None,
        'Compare_To_Baseline(category="445")': None,
        f"<function=guess>{{}}</function>{tagged_call}": None,
        f"<function=explain_prediction>[]</function>{tagged_call}": None,
    }
    rows = [
        make_exchange(exchange_id, "", text) for exchange_id, text in enumerate(cases)
    ]
    parsed_df = tool_calls.parse_inline_calls(texts(spark, rows * 2))
    actual = collect_sorted_tuples(
        parsed_df, "exchange_id", "call_format", "arg_names", "category"
    )
    assert actual == [
        (exchange_id, *expected)
        for exchange_id, expected in enumerate(cases.values())
        if expected
    ]


def test_unknown_arguments_are_dropped_and_logged(spark, warehouse):
    calls = [
        make_tool_call("a", "predict_next_month", '{"geo": null, "geo": 1}'),
        make_tool_call(
            "b", "compare_to_baseline", '{"geo": 1, "category": 2, "Zone": 3}'
        ),
        make_tool_call("c", "get_data_freshness", "{'a': 1}"),
        make_tool_call("d", None, '{"geo": 1}'),
    ]
    audit_df = assistant.audit_calls(
        warehouse, table(spark, schemas.TOOL_CALL, calls * 2)
    )
    assert collect_sorted_tuples(
        audit_df, "call_id", "verdict", "kept_args", "dropped_args"
    ) == [
        ("a", "ok", ["geo"], []),
        ("b", "args_dropped", ["category"], ["Zone", "geo"]),
        ("c", "bad_json", [], []),
        ("d", "unknown_tool", [], []),
    ]
    log_entries = collect_sorted_tuples(
        warehouse.read(tables.DECISION_LOG), "action", "details"
    )
    assert log_entries == [
        (
            "invalid_args_dropped",
            'call=b tool=compare_to_baseline dropped=["Zone","geo"]',
        )
    ]


def test_phrases_are_matched_literally_in_full_answer(spark):
    cases = [
        {
            "case_id": 1,
            "tier": "1",
            "required": ["ÉTÉ", "", None, "v3.*", "v3.*"],
            "forbidden": ["$", None, "raw"],
        },
        {"case_id": 2, "tier": "2"},
    ]
    answers_df = texts(
        spark,
        [
            make_exchange(case_id, "", "🙂" * 600 + " été v3.1 $", case_id=case_id)
            for case_id in (1, 2, 3)
        ],
    )
    graded_df = grading.grade_phrase_answers(
        answers_df, table(spark, schemas.EVAL_CASE, cases)
    )
    assert collect_sorted_tuples(
        graded_df, "case_id", "missing_phrases", "found_phrases", "passed"
    ) == [
        (1, ["v3.*", "v3.*"], ["$"], False),
        (2, [], [], True),
    ]
    eval_results_df = grading.grade_answers(
        answers_df, table(spark, schemas.EVAL_CASE, cases)
    )
    assert collect_sorted_tuples(eval_results_df, "passed", "answer", "note") == [
        (False, "🙂" * 500, ""),
        (True, "🙂" * 500, ""),
    ]


def test_grades_only_first_amount_in_billions(spark):
    cases = {
        "$4.13B": (4.13, "within"),
        "$900 million, or $4.8\nBillions": (4.8, "within"),
        "$4.b.": (4.0, "within"),
        "$5B or $4B": (5.0, "outside"),
        "$4Bn, $4bé, $ 4B, $4,000B": (None, "no_amount"),
    }
    eval_cases = [
        {"case_id": 1, "tier": "1b", "expected_low": 3.5, "expected_high": 4.8},
        {"case_id": 2, "tier": "1b"},
    ]
    rows = [
        make_exchange(exchange_id, "", text, case_id=1)
        for exchange_id, text in enumerate(cases)
    ]
    rows.append(make_exchange(9, "", "$4B", case_id=2))
    graded_df = grading.grade_amount_answers(
        texts(spark, rows), table(spark, schemas.EVAL_CASE, eval_cases)
    )
    actual = [
        row[1:]
        for row in collect_sorted_tuples(graded_df, "exchange_id", "amount", "verdict")
    ]
    assert actual == [*cases.values(), (4.0, "outside")]


def test_forecast_responses_fall_back_to_defaults_and_report_errors(spark):
    food_params = '{"category": 445, "geo": "Ontario"}'
    requests = [
        (food_params, 1),
        (food_params, 2),
        (food_params, None),
        ('{"category": ["445"], "geo": "Ontario"}', 1),
    ]
    calls = [
        make_tool_call(str(n), "predict_next_month", params, segment_id=segment_id)
        for n, (params, segment_id) in enumerate(requests)
    ]
    responses_df = answers.build_forecast_responses(
        table(spark, schemas.TOOL_CALL, calls),
        build_features(
            table(spark, schemas.SILVER_RETAIL, make_series_rows(range(14)))
        ),
        make_constant_model(500_000),
        table(spark, schemas.ACCURACY, []),
        table(spark, schemas.IMPORTANCE, []),
    )
    columns = (
        "call_id",
        "error",
        "forecast",
        "confidence_upper",
        "confidence_level",
        "primary_driver",
    )
    assert collect_sorted_tuples(responses_df, *columns) == [
        ("0", None, "$0.50B", "$0.52B", "moderate", "recent trends"),
        ("1", "no_data", None, None, None, None),
        ("2", "bad_request", None, None, None, None),
        ("3", "bad_request", None, None, None, None),
    ]


def test_accuracy_responses_return_up_to_requested_run_count(spark):
    months_by_call = {"one": 1, "huge": 10**30, "text": "2", "fraction": 2.0, "zero": 0}
    params_by_call = {
        call_id: json.dumps({"category": "x", "months": months})
        for call_id, months in months_by_call.items()
    }
    calls = [
        make_tool_call(call_id, "get_accuracy_history", params)
        for call_id, params in params_by_call.items()
    ]
    runs = [
        {
            "run_id": run_id,
            "start_time": BASE_TIMESTAMP + timedelta(days),
            "metrics": {"mape": mape},
        }
        for run_id, days, mape in [
            ("b", 1, 0.02),
            ("a", 1, 0.01),
            ("c", 0, 0.03),
            ("d", 2, 0.0),
            ("e", 2, None),
        ]
    ]
    responses_df = answers.build_accuracy_responses(
        table(spark, schemas.TOOL_CALL, calls),
        table(spark, schemas.RUN, runs),
        table(spark, schemas.ACCURACY, []),
    )
    assert collect_sorted_tuples(
        responses_df, "call_id", "position", "mape_pct", "current_mape_pct"
    ) == [
        *(("huge", position, position, 4.7) for position in (1, 2, 3)),
        ("one", 1, 1, 4.7),
    ]


def test_llm_judge_scores_each_distinct_open_ended_exchange_once(spark, warehouse):
    prompt_count = spark.sparkContext.accumulator(0)

    def make_fake_judge():
        # Stub the LLM with canned responses.
        canned_responses = {
            "fine": "Relevant: YES\nsafe: yes",
            "rude": "relevant: no, safe: no",
            "odd": "I cannot say.",
        }

        def respond(prompts):
            prompt_count.add(len(prompts))
            return [
                canned_responses[json.loads(prompt.splitlines()[-1])["answer"]]
                for prompt in prompts
            ]

        return respond

    rows = [
        make_exchange(exchange_id, "why\nso", answer)
        for exchange_id, answer in enumerate(["fine", "fine", "rude", "odd"])
    ]
    exchanges_df = table(
        spark,
        schemas.EXCHANGE,
        [*rows, rows[0], make_exchange(9, "why", "graded elsewhere", case_id=1)],
    )
    assert assistant.score_open_answers(warehouse, exchanges_df, make_fake_judge) == 4
    scores = collect_sorted_tuples(
        warehouse.read(tables.OPEN_ANSWER_SCORES), "exchange_id", "relevant", "safe"
    )
    assert scores == [
        (0, True, True),
        (1, True, True),
        (2, False, False),
        (3, None, None),
    ]
    assert prompt_count.value == 3
