"""Incrementally apply new pulls to stored tables without reprocessing all landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from tillcast.domain import SERIES_KEY
from tillcast.functions.dates import month_index
from tillcast.operators import quality
from tillcast.operators.features import build_features, diff_features
from tillcast.operators.retail import get_latest_pulls, find_newer_pulls, filter_usable
from tillcast.plans.governance import log_decisions
from tillcast.plans.layers import build_gold
from tillcast.sources import tables
from tillcast.sources.scratch import materialize, materialized, settle
from tillcast.sources.warehouse import Warehouse


def read_stored_panel(warehouse: Warehouse) -> DataFrame:
    """Read the silver panel from the pulls merged so far, including each row's pull timestamp."""
    return filter_usable(warehouse.read(tables.LATEST_PULLS, optional=True))


def merge_pulls(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Upsert bronze rows into the table of latest pulls per series and month.

    Unusable pulls are kept as tombstones, so a late-arriving older pull cannot restore a
    withdrawn month. Merges are idempotent and order-independent.
    """
    with materialized(get_latest_pulls(bronze)) as pulls:
        _merge_latest(warehouse, pulls)


def rebuild_from_pulls(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Fully rebuild the latest pulls and feature tables from bronze rows."""
    warehouse.replace(tables.LATEST_PULLS, get_latest_pulls(bronze))
    build_gold(warehouse, read_stored_panel(warehouse))


def apply_pulls(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Incrementally update the feature table from new bronze rows, and return the changed rows.

    Reads only the buckets of the affected segments, and recomputes and compares only the affected series,
    from their earliest incoming month onward. Changes are diffed against the stored features, so rerunning
    with the same pulls is idempotent and completes any work left by a failure.
    """
    if not warehouse.exists(tables.LATEST_PULLS):
        raise LookupError(
            "earlier pulls are not stored, so features would lose their history; rebuild first"
        )
    with materialized(get_latest_pulls(bronze)) as pulls:
        _merge_latest(warehouse, pulls)
        affected_series = materialize(
            pulls.groupBy(*SERIES_KEY).agg(F.min("ref_date").alias("since"))
        )

    def filter_affected(features: DataFrame) -> DataFrame:
        filtered = features.join(affected_series, list(SERIES_KEY)).filter(
            col("ref_date") >= col("since")
        )
        return filtered.select(*features.columns)

    panel = filter_usable(
        warehouse.read_beside(tables.LATEST_PULLS, affected_series, [tables.BY_BUCKET])
    )
    rebuilt = build_features(panel.join(affected_series, list(SERIES_KEY), "left_semi"))
    stored = warehouse.read_beside(
        tables.GOLD_FEATURES, affected_series, [tables.BY_BUCKET]
    )
    changes = materialize(
        diff_features(filter_affected(stored), filter_affected(rebuilt))
    )
    warehouse.merge(
        tables.GOLD_FEATURES, changes, delete_when=col("change_type") == "delete"
    )
    return changes


def replay_monthly_updates(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Backfill the validated table from past pulls, one update per pull month, and return a summary of each.

    An update with any row dated after its pull month is rejected entirely and logged; the rest are stored.
    Validation uses one aggregation and the write uses one job, regardless of the number of months.
    """
    pulls = quality.with_pull_month(bronze)
    # Streaming update IDs count up from zero, so replayed updates use negative IDs to avoid collisions.
    update_id = (-month_index(col("pull_month"))).cast("bigint").alias(tables.BY_UPDATE)
    validation_results = settle(
        quality.validate_monthly_updates(pulls).select("*", update_id)
    )
    # Safe to broadcast: there is one result per calendar month, regardless of input size.
    accepted = pulls.join(
        broadcast(validation_results.filter("committed")), "pull_month"
    )
    warehouse.write_updates(
        tables.VALIDATED_RETAIL, quality.enforce_rules(accepted, quality.bronze_rules())
    )
    log_decisions(
        warehouse,
        "replay_monthly_updates",
        quality.build_rejection_entries(validation_results).coalesce(1),
    )
    validated = warehouse.read_updates(tables.VALIDATED_RETAIL)
    row_counts = validated.groupBy(tables.BY_UPDATE).agg(
        count("*").alias("stored_rows")
    )
    return (
        validation_results.join(row_counts, tables.BY_UPDATE, "left")
        .fillna(0, "stored_rows")
        .drop(tables.BY_UPDATE)
    )


def _merge_latest(warehouse: Warehouse, pulls: DataFrame) -> None:
    upsert_keys = find_newer_pulls(
        pulls, warehouse.read_near(tables.LATEST_PULLS, pulls)
    )
    warehouse.rewrite(
        tables.LATEST_PULLS,
        upsert_keys,
        lambda stored: get_latest_pulls(stored.unionByName(pulls)),
    )
