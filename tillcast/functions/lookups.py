"""Lookups against small static mappings, embedded in the plan as literals to avoid joins and shuffles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when

from tillcast.domain import CATEGORY_NAMES


def lookup(key: Column, mapping: Mapping) -> Column:
    """Return the value for `key` in `mapping`, or null if there is no exact match."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), key
    )


def ordinal(key: Column, order: Sequence[str]) -> Column:
    """Return the 1-based position of `key` in `order`, or null if it is absent."""
    return lookup(
        key, {value: position for position, value in enumerate(order, start=1)}
    )


def category_name(code: Column) -> Column:
    """Return the name of a forecast category, falling back to the code if it is unknown."""
    return coalesce(lookup(code, CATEGORY_NAMES), code)


def first_matching_term(lowercase_text: Column, terms: Iterable[str]) -> Column:
    """Return the first of `terms` that is a substring of the lowercased text, keeping the term's original case."""
    return coalesce(
        *(when(lowercase_text.contains(term.lower()), term) for term in terms)
    )
