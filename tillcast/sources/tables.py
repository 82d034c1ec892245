"""Warehouse table definitions, grouped by layer."""

from __future__ import annotations

from dataclasses import dataclass

from tillcast.domain import SERIES_MONTH_KEY
from tillcast.sources import schemas

LAYERS = ("bronze", "silver", "gold", "governance", "ml", "monitoring")

# Partition columns, which are not part of the table schemas. Merge targets are partitioned by the year of
# `ref_date` and a hash bucket of `segment_id`, so a merge leaves other years and segments untouched. Logs are
# partitioned by event date, so a late event is looked up only in its own day's partition. Streaming sinks are
# partitioned by micro-batch (`update_id`), so a retry overwrites its own rows.
BY_YEAR = "ref_year"
BY_BUCKET = "bucket"
BY_DAY = "event_day"
BY_UPDATE = "update_id"

_MERGE_PARTITION_COLUMNS = (BY_YEAR, BY_BUCKET)


@dataclass(frozen=True)
class Table:
    """A table definition: its location, schema, primary key and partition columns (`split`)."""

    layer: str
    name: str
    schema: schemas.Schema
    key: tuple[str, ...] = ()
    split: tuple[str, ...] = ()
    event_time: str | None = None

    @property
    def coarse_key(self) -> schemas.Schema:
        """The schema of the key columns other than `geo` and `naics_code`, used to prefilter rows in a merge."""
        return {
            name: self.schema[name]
            for name in self.key
            if name not in ("geo", "naics_code")
        }

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


BRONZE_RETAIL = Table("bronze", "demand_statcan_retail", schemas.BRONZE_RETAIL)
BRONZE_SIGNALS = Table("bronze", "demand_signals", schemas.SIGNAL)
RAW_RETAIL = Table(
    "bronze", "retail_raw", schemas.to_landing_schema(schemas.BRONZE_RETAIL)
)
VALIDATED_RETAIL = Table(
    "bronze", "retail_clean", schemas.BRONZE_RETAIL, split=(BY_UPDATE,)
)

SILVER_RETAIL = Table("silver", "demand_retail_monthly", schemas.SILVER_RETAIL)
SILVER_SIGNALS = Table("silver", "demand_signals_monthly", schemas.SIGNAL)
SILVER_VIEW = Table(
    "silver", "retail_stream_view", schemas.SILVER_RETAIL, split=(BY_UPDATE,)
)
LATEST_PULLS = Table(
    "silver",
    "retail_latest_pulls",
    schemas.LATEST_PULLS,
    SERIES_MONTH_KEY,
    _MERGE_PARTITION_COLUMNS,
)

GOLD_FEATURES = Table(
    "gold",
    "demand_feature_table",
    schemas.GOLD,
    SERIES_MONTH_KEY,
    _MERGE_PARTITION_COLUMNS,
)
ENRICHED_FEATURES = Table("gold", "demand_features_with_signals", schemas.ENRICHED_GOLD)
ACCURACY = Table("gold", "model_accuracy", schemas.ACCURACY)
IMPORTANCE = Table("gold", "demand_shap_importance", schemas.IMPORTANCE)
PREDICTIONS = Table(
    "gold",
    "demand_predictions",
    schemas.PREDICTION,
    SERIES_MONTH_KEY,
    _MERGE_PARTITION_COLUMNS,
)
OVERRIDES = Table(
    "gold",
    "demand_overrides",
    schemas.OVERRIDE,
    ("override_id",),
    _MERGE_PARTITION_COLUMNS,
)
NEWLY_RESOLVED_OVERRIDES = Table(
    "gold", "newly_settled_overrides", schemas.NEWLY_SETTLED
)
FORECASTS = Table("gold", "demand_forecasts", schemas.FORECAST)

DECISION_LOG = Table("governance", "ai_decision_log", schemas.DECISION)
TOOL_CALL_LOG = Table(
    "governance",
    "tool_call_history",
    schemas.TOOL_CALL,
    ("call_id",),
    (BY_DAY,),
    "called_at",
)
EXCHANGES = Table("governance", "agent_exchanges", schemas.EXCHANGE)
EVAL_CASES = Table("governance", "agent_eval_cases", schemas.EVAL_CASE)
EVAL_RESULTS = Table("governance", "agent_eval_results", schemas.EVAL_RESULT)
OPEN_ANSWER_SCORES = Table(
    "governance", "open_answer_scores", schemas.OPEN_ANSWER_SCORE
)
SCREENED_EXCHANGES = Table(
    "governance",
    "screened_exchanges",
    schemas.SCREENED_EXCHANGE,
    ("exchange_id",),
    (BY_DAY,),
    "sent_at",
)
SESSION_STATES = Table(
    "governance", "session_states", schemas.SESSION_STATE, split=(BY_UPDATE,)
)

RUNS = Table("ml", "runs", schemas.RUN)
MODEL_VERSIONS = Table("ml", "model_versions", schemas.MODEL_VERSION)

RULE_COUNTS = Table("monitoring", "rule_counts", schemas.RULE_COUNT, split=(BY_UPDATE,))
MONTHLY_DRIFT = Table("monitoring", "monthly_drift", schemas.MONTHLY_DRIFT)
BACKTEST_FORECASTS = Table(
    "monitoring", "replayed_forecasts", schemas.REPLAYED_FORECAST
)

ALL_TABLES = tuple(
    value for value in dict(globals()).values() if isinstance(value, Table)
)

# Tables created when a warehouse is initialized. Every other table is created by the job that writes it.
INITIAL_TABLES = (
    BRONZE_RETAIL,
    BRONZE_SIGNALS,
    SILVER_RETAIL,
    GOLD_FEATURES,
    PREDICTIONS,
    DECISION_LOG,
    TOOL_CALL_LOG,
)
