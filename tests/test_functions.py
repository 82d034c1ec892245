"""Tests for column functions. Malformed inputs are synthetic cases that exercise the parsers."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from tillcast.functions import arguments, dates, lookups, numeric, parsing
from tillcast.session import changed_settings
from tillcast.sources.schemas import create_literal_df


def apply(spark, column_func, values, data_type="string"):
    df = create_literal_df(spark, {"given": data_type}, [[value] for value in values])
    return [result for (result,) in df.select(column_func(F.col("given"))).collect()]


def assert_function_outputs(spark, column_func, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, column_func, cases, data_type))) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_well_formed_dates_and_numbers(spark, ansi):
    invalid_dates = ["2023-02-29", "2021-13-01", "0000-01-01"]
    invalid_dates += ["2021-1-01", "2021-01", "2021-01-01T", "2021-01-01\n", "", None]
    invalid_months = ["2017-13", "2017", " 2017-01"]
    invalid_numbers = [
        "1,5",
        "$5",
        "1 5",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x10",
        "..",
        ".",
        "\t1",
        "٣",
        "",
        None,
    ]
    valid_numbers = {" 1.5 ": 1.5, "+2": 2.0, "-.5": -0.5, "3.": 3.0, "1E-2": 0.01}
    with changed_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_function_outputs(
            spark,
            parsing.parse_day,
            {" 2024-02-29 ": date(2024, 2, 29), **dict.fromkeys(invalid_dates)},
        )
        assert_function_outputs(
            spark,
            parsing.parse_month,
            {"2017-01": date(2017, 1, 1), **dict.fromkeys(invalid_months)},
        )
        assert_function_outputs(
            spark,
            parsing.parse_number,
            {**valid_numbers, **dict.fromkeys(invalid_numbers)},
        )


def test_timestamps_parse_as_utc_regardless_of_session_time_zone(spark):
    # This hour does not exist in Toronto because of the DST transition.
    micros = int(datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc).timestamp()) * 10**6
    invalid_timestamps = [
        "2025-03-09",
        "2025-03-09T02:30:00",
        "2025-03-09 24:00:00",
        "2025-03-09 02:30:00.1234567",
        "pending",
    ]
    cases = {
        "2025-03-09 02:30:00": micros,
        " 2025-03-09 02:30:00.25 ": micros + 250_000,
        **dict.fromkeys(invalid_timestamps),
    }
    with changed_settings(spark, {"spark.sql.session.timeZone": "America/Toronto"}):
        assert_function_outputs(
            spark, lambda col: unix_micros(parsing.parse_utc_time(col)), cases
        )
        date_cases = {
            "2025-04-01 00:00:00": date(2025, 4, 1),
            "1969-12-31 23:59:59.5": date(1969, 12, 31),
        }
        assert_function_outputs(
            spark, lambda col: dates.utc_date(parsing.parse_utc_time(col)), date_cases
        )


def test_round_half_up_rounds_ties_away_from_zero(spark):
    cases = {
        0.125: 0.13,
        -0.125: -0.13,
        1.005: 1.01,
        100 * 0.04685: 4.69,
        2.674999: 2.67,
        1e300: 1e300,
        None: None,
    }
    cases[2_000_000_000_000.125] = 2_000_000_000_000.13
    assert_function_outputs(
        spark, lambda col: numeric.round_half_up(col, 2), cases, "double"
    )


def test_formats_display_labels(spark):
    assert_function_outputs(
        spark,
        numeric.billions_label,
        {505_000.0: "$0.51B", -1.0: "$0.00B", None: None},
        "double",
    )
    assert_function_outputs(
        spark,
        numeric.plus_minus_label,
        {0.0468: "±4.7%", 0.0205: "±2.1%", None: None},
        "double",
    )
    assert_function_outputs(
        spark,
        lookups.category_name,
        {"445": "Food and Beverage", "0445": "0445", None: None},
    )


def test_shift_month_crosses_year_boundaries():
    assert [
        dates.shift_month(date(2026, 1, 31), offset) for offset in (-1, 11, 12)
    ] == [
        date(2025, 12, 1),
        date(2026, 12, 1),
        date(2027, 1, 1),
    ]


class JsonMembers(list):
    """Key-value pairs of a JSON object, including duplicate keys."""


def reference_json_members(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            text, object_pairs_hook=JsonMembers, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return None
    if not isinstance(parsed, JsonMembers):
        return None
    return [
        (key, str(value) if type(value) in (str, int) else None, type(value) is int)
        for key, value in parsed
    ]


def assert_matches_stdlib_json(spark, texts):
    assert_function_outputs(
        spark,
        arguments.json_arguments,
        {text: reference_json_members(text) for text in texts},
    )


def test_json_arguments_requires_exactly_one_valid_object(spark):
    valid = ["{}", ' {"a": 1}\n', '{"a":1.0,"b":1e2,"c":true,"d":null,"e":[1]}']
    duplicate_keys = ['{"a":"1","a":2}', '{"a":{"b":1,"b":2}}']
    edge_cases = [
        '{"":""}',
        '{"end":0}',
        '{"$":"$"}',
        r'{"q\"":"\\é"}',
        '{"a":-123456789012345678901234567890}',
    ]
    trailing_content = [
        '{"a":1} x',
        '{"a":1}{"b":2}',
        '{"a":1},{"end":0}]',
        '{"a":1}]',
        '{"a":1},{"b":2}',
        '{"a":1},null',
    ]
    nonstandard_syntax = [
        "{'a':1}",
        "{a:1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"\t"}',
        r'{"a":"\x"}',
        '{"a":1/**/}',
    ]
    truncated_or_non_object = [
        '{"a":1',
        '{"a":[1',
        '{"a":"',
        "[]",
        "[{}]",
        "null",
        '"text"',
        "1",
        "",
        None,
    ]
    assert_matches_stdlib_json(
        spark,
        [
            *valid,
            *duplicate_keys,
            *edge_cases,
            *trailing_content,
            *nonstandard_syntax,
            *truncated_or_non_object,
        ],
    )


def test_long_json_strings_are_not_truncated(spark):
    assert_matches_stdlib_json(
        spark, [json.dumps({"note": 'a"\n' * 50_000, "geo": "Quebec"})]
    )


_JSON_STRINGS = st.text('ab$"\\{}[],: é\n', max_size=4)
_JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | _JSON_STRINGS,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(_JSON_STRINGS, children, max_size=2),
    max_leaves=3,
)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.dictionaries(_JSON_STRINGS, _JSON_VALUES, max_size=3).map(json.dumps),
        min_size=10,
        max_size=10,
    )
)
def test_json_arguments_matches_stdlib_after_deleting_any_character(spark, texts):
    mutated_texts = [
        text[:i] + text[i + 1 :] for text in texts for i in range(len(text) + 1)
    ]
    assert_matches_stdlib_json(spark, mutated_texts)


def test_keyword_arguments_requires_literals_and_unique_names(spark):
    valid_cases = {
        """ a = "x, b='y'" ,b=-2,c=''""": [
            ("a", "x, b='y'", False),
            ("b", "-2", True),
            ("c", "", False),
        ]
    }
    invalid_inputs = [
        "",
        "a=1,a=2",
        "a=1,",
        "a=1.5",
        "a=b",
        "a=f()",
        r'a="\n"',
        "1a=1",
        '"x"',
        "a=1 b=2",
    ]
    assert_function_outputs(
        spark,
        arguments.keyword_arguments,
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )
