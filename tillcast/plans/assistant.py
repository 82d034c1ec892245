"""Audit the forecast assistant and evaluate its answers from its logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.operators import grading, messages, open_answers, tool_calls
from tillcast.plans.governance import Run, log_decision, log_decisions, record_runs
from tillcast.sources import tables
from tillcast.sources.scratch import materialize
from tillcast.sources.warehouse import Warehouse

ASSISTANT = "demand_agent"


def log_messages(warehouse: Warehouse, exchanges: DataFrame) -> None:
    """Append an entry for every accepted or refused message to the decision log."""
    log_decisions(
        warehouse,
        ASSISTANT,
        messages.build_audit_entries(
            messages.apply_guardrail(messages.extract_texts(exchanges))
        ),
    )


def audit_calls(warehouse: Warehouse, calls: DataFrame) -> DataFrame:
    """Return the verdict for every tool call, and log calls with dropped arguments."""
    audit = materialize(tool_calls.audit_arguments(calls))
    log_decisions(
        warehouse, ASSISTANT, tool_calls.build_dropped_argument_entries(audit)
    )
    return audit


def evaluate_answers(
    warehouse: Warehouse, exchanges: DataFrame, cases: DataFrame
) -> tuple[int, int]:
    """Overwrite the evaluation results, record each tier's pass rate and return the passed and total counts."""
    run = Run("agent_eval_v1", tags={"agent_name": ASSISTANT})
    total_count = warehouse.replace(
        tables.EVAL_RESULTS,
        grading.grade_answers(messages.extract_texts(exchanges), cases),
    )
    pass_rates = grading.compute_pass_rates(
        warehouse.read(tables.EVAL_RESULTS)
    ).collect()
    run.metrics = {
        f"tier{row.tier}_{name}": row[name]
        for row in pass_rates
        for name in ("passed", "total", "pass_pct")
    }
    record_runs(warehouse, run)
    passed_count = sum(row.passed for row in pass_rates)
    log_decision(
        warehouse,
        "evaluate_answers",
        "eval_complete",
        passed=passed_count,
        total=total_count,
        run_id=run.run_id,
    )
    return passed_count, total_count


def score_open_answers(
    warehouse: Warehouse,
    exchanges: DataFrame,
    client_factory: open_answers.ModelClientFactory,
) -> int:
    """Score open-ended answers with a language model, overwrite the scores table and return its row count."""
    scores = open_answers.score_with_model(
        messages.extract_texts(exchanges), client_factory
    )
    row_count = warehouse.replace(tables.OPEN_ANSWER_SCORES, scores)
    log_decision(
        warehouse, "score_open_answers", "open_answers_scored", answers=row_count
    )
    return row_count
