"""Versioned model registry. All jobs use the latest version with the champion alias."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillcast.models.ensemble import TreeEnsemble
from tillcast.operators.runs import select_best_candidate
from tillcast.plans.governance import log_decision
from tillcast.sources import schemas, tables
from tillcast.sources.warehouse import Warehouse

CHAMPION_ALIAS = "champion"


def get_champion_version(warehouse: Warehouse) -> Row | None:
    """Return the current champion's registry entry, or None if there is no champion."""
    versions = warehouse.read(tables.MODEL_VERSIONS, optional=True)
    return (
        versions.filter(col("model_alias") == CHAMPION_ALIAS)
        .orderBy(desc("model_version"))
        .first()
    )


def load_champion(warehouse: Warehouse) -> TreeEnsemble:
    """Load the champion model from storage."""
    version = get_champion_version(warehouse)
    if version is None:
        raise LookupError(f"no champion is registered in {warehouse.root}")
    return TreeEnsemble.load(warehouse.spark, version.model_path)


def promote_best(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Promote the most accurate training run to champion and return its entry (empty if no run is eligible)."""
    best_run = select_best_candidate(runs).first()
    if best_run is None:
        return schemas.create_literal_df(warehouse.spark, schemas.MODEL_VERSION, [])
    return register_champion(warehouse, **best_run.asDict())


def register_champion(
    warehouse: Warehouse,
    model_path: str,
    run_id: str | None = None,
    run_name: str | None = None,
    mape: float | None = None,
) -> DataFrame:
    """Register a model, possibly trained externally, as the next version and the new champion."""
    (latest_version,) = (
        warehouse.read(tables.MODEL_VERSIONS, optional=True)
        .agg(F.max("model_version"))
        .first()
    )
    version = (latest_version or 0) + 1
    row = (run_id, run_name, mape, model_path, CHAMPION_ALIAS, version)
    entry = schemas.create_literal_df(warehouse.spark, schemas.MODEL_VERSION, [row])
    warehouse.append(tables.MODEL_VERSIONS, entry)
    log_decision(
        warehouse,
        "registry",
        "model_promoted_to_champion",
        model_version=version,
        run_id=run_id,
        mape=mape,
    )
    return entry
