"""Initialize a warehouse and register it in the SQL catalog. Both operations are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillcast.operators.relational import union_all
from tillcast.plans import sql_functions
from tillcast.sources import files, tables
from tillcast.sources.warehouse import Warehouse


def bootstrap(warehouse: Warehouse) -> DataFrame:
    """Create the layers, landing folder and initial tables if missing, then register and list all tables."""
    files.make_folder(warehouse.spark, warehouse.landing.folder)
    attach(warehouse, *tables.INITIAL_TABLES)
    return list_tables(warehouse)


def attach(warehouse: Warehouse, *required_tables: tables.Table) -> None:
    """Register stored tables and table functions in the session. Missing `required_tables` are created empty."""
    for layer in tables.LAYERS:
        warehouse.declare_layer(layer)
    for table in tables.ALL_TABLES:
        if table in required_tables or warehouse.exists(table):
            warehouse.declare(table)
    sql_functions.define_data_freshness(warehouse)
    sql_functions.define_explain_prediction(warehouse)


def list_tables(warehouse: Warehouse) -> DataFrame:
    """List the catalog tables in each layer with their row counts."""
    spark = warehouse.spark
    return union_all(
        spark.table(f"{table.namespace}.{table.tableName}").agg(
            lit(layer).alias("layer"),
            lit(table.tableName).alias("table_name"),
            count("*").alias("row_count"),
        )
        for layer in tables.LAYERS
        for table in spark.sql(f"SHOW TABLES IN {warehouse.database(layer)}").collect()
        if not table.isTemporary
    )
