"""Writers for the append-only decision log and experiment run history."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit

from tillcast.sources import schemas, tables
from tillcast.sources.warehouse import Warehouse


@dataclass
class Run:
    """An experiment run. Create it when the job starts, populate it, and pass it to `record_runs`."""

    run_name: str
    params: Mapping[str, object] = field(default_factory=dict)
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    tags: Mapping[str, object] = field(default_factory=dict)
    model_path: str | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    start_time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))


def record_runs(warehouse: Warehouse, *runs: Run) -> None:
    """Append runs to the experiment history."""
    rows = [
        (
            run.run_id,
            run.run_name,
            run.start_time,
            {name: str(value) for name, value in run.params.items()},
            {
                name: None if value is None else float(value)
                for name, value in run.metrics.items()
            },
            {name: str(value) for name, value in run.tags.items()},
            run.model_path,
        )
        for run in runs
    ]
    warehouse.append(
        tables.RUNS, schemas.create_literal_df(warehouse.spark, schemas.RUN, rows)
    )


def log_decisions(warehouse: Warehouse, agent_name: str, entries: DataFrame) -> None:
    """Append `(action, details)` entries to the decision log in a single write, each with a unique ID."""
    audit_cols = {
        "decision_id": F.uuid(),
        "logged_at": current_timestamp(),
        "agent_name": lit(agent_name),
    }
    warehouse.append(tables.DECISION_LOG, entries.withColumns(audit_cols))


def log_decision(
    warehouse: Warehouse, agent_name: str, action: str, **metadata: object
) -> None:
    """Append one decision log entry, formatting `metadata` as `name=value` pairs in its details."""
    details = " ".join(f"{name}={value}" for name, value in metadata.items())
    entry = schemas.create_literal_df(
        warehouse.spark, {"action": "string", "details": "string"}, [(action, details)]
    )
    log_decisions(warehouse, agent_name, entry)
