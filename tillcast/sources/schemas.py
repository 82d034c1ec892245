"""Explicit schemas for all inputs and stored tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.domain import LAGGED_SIGNALS, TREND_KEYWORDS

Schema = Mapping[str, str]

_SERIES = {"segment_id": "bigint", "geo": "string", "naics_code": "string"}
_SERIES_MONTH = {
    "segment_id": "bigint",
    "ref_date": "date",
    "geo": "string",
    "naics_code": "string",
}
_EXTRACT = {
    "segment_id": "bigint",
    "table_id": "string",
    "ref_date": "string",
    "geo": "string",
}
_CONTENT_BLOCKS = "array<struct<type:string,text:string>>"

RETAIL_EXTRACT = {
    **_EXTRACT,
    "naics_label": "string",
    "value": "double",
    "status": "string",
}
PRICE_EXTRACT = {**_EXTRACT, "product": "string", "value": "double"}
TREND_EXTRACT = {
    "segment_id": "bigint",
    "ref_date": "date",
    **dict.fromkeys(TREND_KEYWORDS, "double"),
}

SILVER_RETAIL = {
    **_SERIES_MONTH,
    "naics_description": "string",
    "value": "double",
    "status": "string",
}
BRONZE_RETAIL = {**SILVER_RETAIL, "source_table": "string", "pulled_at": "timestamp"}
LATEST_PULLS = {**SILVER_RETAIL, "pulled_at": "timestamp"}

CPI = {**_SERIES_MONTH, "cpi_value": "double", "pulled_at": "timestamp"}
SIGNAL = {
    **_SERIES_MONTH,
    "signal_name": "string",
    "signal_value": "double",
    "source": "string",
    "pulled_at": "timestamp",
}

GOLD = {
    **SILVER_RETAIL,
    "lag_1m": "double",
    "lag_2m": "double",
    "lag_3m": "double",
    "lag_6m": "double",
    "lag_12m": "double",
    "rolling_3m_avg": "double",
    "rolling_6m_avg": "double",
    "month": "int",
    "naics_encoded": "int",
    "geo_encoded": "int",
}
ENRICHED_GOLD = {**GOLD, **dict.fromkeys(LAGGED_SIGNALS, "double")}

PREDICTION = {
    "segment_id": "bigint",
    "ref_date": "date",
    "naics_code": "string",
    "category_name": "string",
    "geo": "string",
    "actual_value": "double",
    "predicted_value": "double",
    "abs_error": "double",
    "pct_error": "double",
    "model_version": "string",
    "run_date": "date",
}
OVERRIDE = {
    "override_id": "bigint",
    **_SERIES_MONTH,
    "override_value": "double",
    "actual_value": "double",
    "entered_at": "timestamp",
    "reason": "string",
}
NEWLY_SETTLED = {**_SERIES, "newly_scored": "bigint"}
FORECAST = {
    **_SERIES,
    "data_through": "date",
    "target_month": "date",
    "predicted_value": "double",
    "low_value": "double",
    "high_value": "double",
}
REPLAYED_FORECAST = {
    "run_date": "date",
    **_SERIES,
    "target_month": "date",
    "predicted_value": "double",
    "settled_on": "date",
    "actual_value": "double",
    "pct_error": "double",
}
ACCURACY = {
    "naics_code": "string",
    "category_name": "string",
    "mape": "double",
    "model_version": "string",
    "run_id": "string",
}
IMPORTANCE = {
    "naics_code": "string",
    "naics_description": "string",
    "feature": "string",
    "mean_abs_shap": "double",
}

TREE = {
    "tree_id": "bigint",
    "split_features": "array<string>",
    "thresholds": "array<double>",
    "leaf_values": "array<double>",
    "leaf_rows": "array<bigint>",
}
RUN = {
    "run_id": "string",
    "run_name": "string",
    "start_time": "timestamp",
    "params": "map<string,string>",
    "metrics": "map<string,double>",
    "tags": "map<string,string>",
    "model_path": "string",
}
MODEL_VERSION = {
    "run_id": "string",
    "run_name": "string",
    "mape": "double",
    "model_path": "string",
    "model_alias": "string",
    "model_version": "int",
}

EXCHANGE = {
    "exchange_id": "bigint",
    "session_id": "string",
    "sent_at": "timestamp",
    "case_id": "bigint",
    "request_items": f"array<struct<role:string,content:string,blocks:{_CONTENT_BLOCKS}>>",
    "response_items": f"array<struct<type:string,content:{_CONTENT_BLOCKS}>>",
}
TOOL_CALL = {
    "call_id": "string",
    "called_at": "timestamp",
    "agent_name": "string",
    "segment_id": "bigint",
    "tool_name": "string",
    "parameters": "string",
    "result_summary": "string",
}
EVAL_CASE = {
    "case_id": "bigint",
    "tier": "string",
    "label": "string",
    "question": "string",
    "required": "array<string>",
    "forbidden": "array<string>",
    "expected_low": "double",
    "expected_high": "double",
}
EVAL_RESULT = {
    "exchange_id": "bigint",
    "tier": "string",
    "label": "string",
    "question": "string",
    "answer": "string",
    "passed": "boolean",
    "note": "string",
}
OPEN_ANSWER_SCORE = {"exchange_id": "bigint", "relevant": "boolean", "safe": "boolean"}
DECISION = {
    "decision_id": "string",
    "logged_at": "timestamp",
    "agent_name": "string",
    "action": "string",
    "details": "string",
}
SCREENED_EXCHANGE = {
    "exchange_id": "bigint",
    "session_id": "string",
    "sent_at": "timestamp",
    "verdict": "string",
    "named_category": "string",
    "named_geo": "string",
}
SESSION_STATE = {
    "session_id": "string",
    "allowed_count": "bigint",
    "blocked_count": "bigint",
    "out_of_scope_count": "bigint",
    "last_sent_at": "timestamp",
    "category": "string",
    "geo": "string",
}

RULE_COUNT = {
    "rule_name": "string",
    "stage": "string",
    "checked_rows": "bigint",
    "failed_rows": "bigint",
}
MONTHLY_DRIFT = {
    "scope": "string",
    "naics_code": "string",
    "ref_date": "date",
    "scored_rows": "bigint",
    "month_mape": "double",
    "recent_mape": "double",
    "retrain": "boolean",
}


def to_landing_schema(schema: Schema) -> Schema:
    """Return the landing file schema, in which every column except `segment_id` is a string."""
    return {
        name: dtype if name == "segment_id" else "string"
        for name, dtype in schema.items()
    }


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for readers and `CREATE TABLE`."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in schema order, and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )


def create_literal_df(
    spark: SparkSession, schema: Schema, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small single-partition DataFrame from Python values. Using Arrow avoids a Python worker task."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], to_arrow_schema(spark_schema)
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
