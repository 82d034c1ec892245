"""Test that queries match their SQL equivalents on tables with nulls and duplicate rows."""

from __future__ import annotations

import uuid

import pytest

from tests.comparison import assert_same_rows, run_sql
from tillcast.queries import assistant
from tillcast.queries.statements import statement


def test_decision_log_has_one_stable_entry_per_message(spark, rough_data):
    log_df = assistant.log_agent_decisions(spark, rough_data)
    assert_same_rows(
        log_df.drop("decision_id", "logged_at"),
        run_sql(statement("message_audit_entries"), rough_data),
    )
    entries = log_df.collect()
    assert len({uuid.UUID(entry.decision_id) for entry in entries}) == len(entries)
    assert sorted(log_df.collect()) == sorted(entries)
