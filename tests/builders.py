"""Builders for small test inputs. All sales, chat turns and tool calls are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillcast.domain import CATEGORIES, PROVINCES, SERIES_MONTH_KEY
from tillcast.functions.dates import shift_month
from tillcast.models.ensemble import SPLITS, Tree, TreeEnsemble
from tillcast.sources import schemas
from tillcast.sources.inputs import INPUT_SCHEMAS

START_DATE = date(2020, 1, 1)
BASE_TIMESTAMP = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)
ONTARIO_FOOD = {"segment_id": 1, "geo": "Ontario", "naics_code": "445"}

_NON_NULLABLE_COLUMNS = {
    "signal_landing": ("segment_id", "feed"),
    "retail_extract": ("segment_id", "table_id"),
    "price_extract": ("segment_id", "table_id"),
    "champion_trees": tuple(schemas.TREE),
    "prediction_history": (
        *SERIES_MONTH_KEY,
        "category_name",
        "predicted_value",
        "model_version",
        "run_date",
    ),
    "forecast_overrides": ("override_id",),
    "model_runs": ("run_id", "start_time"),
    "agent_exchanges": ("exchange_id", "sent_at"),
    "tool_calls": ("call_id", "called_at"),
    "eval_cases": ("case_id", "tier", "label", "question"),
}
_TABLES_WITHOUT_DUPLICATES = (
    "champion_trees",
    "prediction_history",
    "forecast_overrides",
    "model_runs",
    "eval_cases",
)


def write_dirty_copy(source_dir: str, target_dir: str) -> None:
    """Copy a data directory, shuffling rows and injecting nulls and duplicates where the tables allow them."""
    rng = np.random.default_rng(7)
    for name in INPUT_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        row_indices = np.arange(table.num_rows)
        for index, field in enumerate(table.schema):
            if field.name not in _NON_NULLABLE_COLUMNS.get(name, ("segment_id",)):
                masked_indices = pa.array(
                    row_indices, mask=rng.random(table.num_rows) < 0.02
                )
                table = table.set_column(
                    index, field, table[index].take(masked_indices)
                )
        if name not in _TABLES_WITHOUT_DUPLICATES:
            row_indices = np.concatenate(
                [row_indices, rng.choice(row_indices, table.num_rows // 10)]
            )
        pq.write_table(
            table.take(rng.permutation(row_indices)), f"{target_dir}/{name}.parquet"
        )


def table(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return schemas.create_literal_df(
        spark, schema, [[row.get(name) for name in schema] for row in rows]
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns in order."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def month(offset: int) -> date:
    return shift_month(START_DATE, offset)


def make_series_rows(
    values: Sequence[float | None], skip: Sequence[int] = (), **key
) -> list[dict]:
    """Build monthly silver rows for one series starting at `START_DATE`, omitting the month offsets in `skip`."""
    monthly_values = (
        (offset, value) for offset, value in enumerate(values) if offset not in skip
    )
    return [
        {**ONTARIO_FOOD, **key, "ref_date": month(offset), "value": value}
        for offset, value in monthly_values
    ]


def make_seasonal_panel(
    num_months: int = 66, categories: Sequence[str] = CATEGORIES[:2]
) -> list[dict]:
    """Build a panel with varying levels, strong shared yearly seasonality, noise, a gap, a null and a zero."""
    rng, rows = random.Random(3), []
    for code in categories:
        for geo in PROVINCES:
            level = rng.uniform(500, 1500)
            values = [
                level * (1 + 0.3 * math.sin(t * math.pi / 6)) * rng.gauss(1, 0.05)
                for t in range(num_months)
            ]
            rows += make_series_rows(
                [round(value) for value in values], geo=geo, naics_code=code
            )
    rows[20]["value"], rows[num_months - 2]["value"] = None, 0
    return rows[:100] + rows[101:]


def make_landing_row(
    ref_date="2020-01-01", value="1", pulled_at="2025-01-01 00:00:00", **overrides
) -> dict:
    """Build one row of the retail landing table."""
    return {
        **ONTARIO_FOOD,
        "ref_date": ref_date,
        "value": value,
        "pulled_at": pulled_at,
        **overrides,
    }


def make_landing_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return table(spark, INPUT_SCHEMAS["retail_landing"], rows)


def make_exchange(
    exchange_id: int,
    message: str,
    answer: str = "",
    session_id: str | None = "s",
    minute: float = 0,
    **overrides,
):
    """Build a logged chat exchange sent `minute` minutes after `BASE_TIMESTAMP`."""
    return {
        "exchange_id": exchange_id,
        "session_id": session_id,
        "sent_at": BASE_TIMESTAMP + timedelta(minutes=minute),
        "request_items": [{"role": "user", "content": message}],
        "response_items": [
            {"type": "message", "content": [{"type": "output_text", "text": answer}]}
        ],
        **overrides,
    }


def make_tool_call(
    call_id: str, tool_name: str | None, parameters: str | None, **overrides
) -> dict:
    """Build a logged tool call for segment 1."""
    fields = {"call_id": call_id, "tool_name": tool_name, "parameters": parameters}
    return {"called_at": BASE_TIMESTAMP, "segment_id": 1, **fields, **overrides}


def make_constant_model(prediction: float) -> TreeEnsemble:
    return TreeEnsemble(
        [
            Tree(
                ["month"] * SPLITS,
                [0.0] * SPLITS,
                [prediction] * (SPLITS + 1),
                [1] * (SPLITS + 1),
            )
        ]
    )


def make_random_model(
    features: Sequence[str], trees: int = 6, scale: int = 10
) -> TreeEnsemble:
    """Build random trees that reuse features along a path and have integer thresholds that rows can equal exactly."""
    rng = random.Random(5)
    return TreeEnsemble(
        [
            Tree(
                rng.choices(features, k=SPLITS),
                [float(rng.randint(1, scale)) for _ in range(SPLITS)],
                [rng.uniform(-1, 3) * scale / trees / 2 for _ in range(SPLITS + 1)],
                [rng.randint(1, 50) for _ in range(SPLITS + 1)],
            )
            for _ in range(trees)
        ]
    )


def reference_predict(model: TreeEnsemble, row: Mapping) -> float:
    """Compute the expected prediction by traversing each tree in pure Python."""
    total = 0.0
    for tree in model.trees:
        node = 0
        while node < SPLITS:
            value = row[tree.split_features[node]]
            node = 2 * node + (
                1 if value is None or value < tree.thresholds[node] else 2
            )
        total += tree.leaf_values[node - SPLITS]
    return total
