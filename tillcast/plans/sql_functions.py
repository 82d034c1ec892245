"""SQL table-valued functions for analysts, defined over the warehouse's catalog tables.

Each function is persisted in the gold database, so any session sharing the catalog can call it after `USE`.
It is also registered as a temporary function, so the defining session can call it from any database.
"""

from __future__ import annotations

from tillcast.plans.governance import log_decision
from tillcast.sources import tables
from tillcast.sources.warehouse import Warehouse

DATA_FRESHNESS_SIGNATURE = "get_data_freshness()"
EXPLAIN_PREDICTION_SIGNATURE = "explain_prediction(category STRING, geo STRING)"

_FRESHNESS_TABLES = (tables.SILVER_RETAIL, tables.GOLD_FEATURES)
_EMPTY_IMPORTANCE_SQL = (
    "(SELECT '' AS naics_code, '' AS feature, 0D AS mean_abs_shap LIMIT 0)"
)


def define_data_freshness(warehouse: Warehouse) -> None:
    """Define `get_data_freshness()`: the latest month and the row count of the silver and gold tables."""
    body = " UNION ALL ".join(
        f"SELECT '{table.layer}', max(ref_date), count(*) FROM {_declare_table(warehouse, table)}"
        for table in _FRESHNESS_TABLES
    )
    _create_table_function(
        warehouse,
        DATA_FRESHNESS_SIGNATURE,
        "layer STRING, latest_date DATE, row_count BIGINT",
        body,
    )


def define_explain_prediction(warehouse: Warehouse) -> None:
    """Define `explain_prediction(category, geo)`, which ranks a category's features by importance.

    It returns no rows until importance is computed. `geo` is ignored because importance is pooled across provinces.
    """
    source = (
        _declare_table(warehouse, tables.IMPORTANCE)
        if warehouse.exists(tables.IMPORTANCE)
        else _EMPTY_IMPORTANCE_SQL
    )
    body = f"""
        SELECT feature, mean_abs_shap, place
        FROM (SELECT *, row_number() OVER (PARTITION BY naics_code ORDER BY mean_abs_shap DESC, feature) AS place
              FROM {source})
        WHERE naics_code = explain_prediction.category
    """
    _create_table_function(
        warehouse,
        EXPLAIN_PREDICTION_SIGNATURE,
        "feature STRING, mean_abs_shap DOUBLE, rank BIGINT",
        body,
    )


def register_data_freshness(warehouse: Warehouse) -> None:
    """Create or replace `get_data_freshness` and record it in the decision log."""
    define_data_freshness(warehouse)
    log_decision(
        warehouse,
        "sql_functions",
        "sql_function_registered",
        function=DATA_FRESHNESS_SIGNATURE,
    )


def register_explain_prediction(warehouse: Warehouse) -> None:
    """Create or replace `explain_prediction` and record it in the decision log."""
    define_explain_prediction(warehouse)
    log_decision(
        warehouse,
        "sql_functions",
        "sql_function_registered",
        function=EXPLAIN_PREDICTION_SIGNATURE,
    )


def _declare_table(warehouse: Warehouse, table: tables.Table) -> str:
    warehouse.declare_layer(table.layer)
    warehouse.declare(table)
    return warehouse.sql_name(table)


def _create_table_function(
    warehouse: Warehouse, signature: str, return_schema: str, body: str
) -> None:
    warehouse.declare_layer("gold")
    for prefix in (f"FUNCTION {warehouse.database('gold')}.", "TEMPORARY FUNCTION "):
        warehouse.spark.sql(
            f"CREATE OR REPLACE {prefix}{signature} RETURNS TABLE ({return_schema}) RETURN {body}"
        )
