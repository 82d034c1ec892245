"""Parse named tool arguments from JSON or `name=value` text without executing the input.

Both parsers return an array of `(name, text, is_integer)` structs in input order, or null if the
input is malformed. `text` holds strings unchanged and integers as their digits, and is null for
any other value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    map_contains_key,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

_INTEGER_PATTERN = r"-?[0-9]++"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_KEYWORD_ARGUMENT_PATTERN = rf"""\s*+([A-Za-z_][A-Za-z0-9_]*+)\s*+=\s*+({_INTEGER_PATTERN}|"[^"\\]*+"|'[^'\\]*+')\s*+"""


def json_arguments(text: Column) -> Column:
    """Parse the top-level fields of `text` if it is exactly one strictly valid JSON object.

    `from_json` ignores content after the first value and does not distinguish `"6"` from `6`.
    Prefixing every string with `$` solves both problems: strings stay distinct from other types,
    and a trailing sentinel object with an unprefixed key, which the input cannot forge, confirms
    that the parser consumed the entire input.
    """
    prefixed_json = regexp_replace(text, _JSON_STRING_PATTERN, r'"\$$1"')
    parsed_objects = from_json(
        concat(lit("["), prefixed_json, lit(',{"end":0}]')),
        "array<map<string,string>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_arguments(objects: Column) -> Column:
        has_sentinel = map_contains_key(get(objects, 1), "end")
        return when(
            has_sentinel, transform(map_entries(get(objects, 0)), _parse_json_argument)
        )

    # Bind the parsed value to a lambda variable to avoid reparsing the JSON on each reference.
    return transform(array(parsed_objects), extract_arguments)[0]


def keyword_arguments(text: Column) -> Column:
    """Parse text such as `a="x", b=2`. Names must be unique and values must be integers or quoted strings."""
    names = regexp_extract_all(text, lit(f"(?U){_KEYWORD_ARGUMENT_PATTERN}"), 1)
    values = regexp_extract_all(text, lit(f"(?U){_KEYWORD_ARGUMENT_PATTERN}"), 2)
    is_well_formed = text.rlike(
        rf"(?U)\A{_KEYWORD_ARGUMENT_PATTERN}(?:,{_KEYWORD_ARGUMENT_PATTERN})*+\z"
    )
    return when(
        is_well_formed & (array_distinct(names) == names),
        zip_with(names, values, _parse_keyword_argument),
    )


def get_argument_names(arguments: Column) -> Column:
    """Return the distinct argument names, sorted by code point."""
    return sort_array(array_distinct(arguments["name"]))


def get_argument(arguments: Column, name: str) -> Column:
    """Return the argument that exactly matches `name`, using the last occurrence for duplicate JSON keys."""
    return try_element_at(
        F.filter(arguments, lambda argument: argument["name"] == name), lit(-1)
    )


def _parse_json_argument(entry: Column) -> Column:
    value = entry["value"]
    string_value = when(value.startswith("$"), substr(value, lit(2)))
    return _build_argument_struct(substr(entry["key"], lit(2)), value, string_value)


def _parse_keyword_argument(name: Column, value: Column) -> Column:
    return _build_argument_struct(name, value, substr(value, lit(2), length(value) - 2))


def _build_argument_struct(name: Column, value: Column, string_value: Column) -> Column:
    is_integer = coalesce(value.rlike(rf"\A{_INTEGER_PATTERN}\z"), lit(False))
    text = when(is_integer, value).otherwise(string_value)
    return struct(
        name.alias("name"), text.alias("text"), is_integer.alias("is_integer")
    )
