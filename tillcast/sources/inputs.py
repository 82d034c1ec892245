"""Read the input tables of a data folder, each stored as `<name>.parquet` (a single file or a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources import files, schemas

INPUT_SCHEMAS = {
    "retail_landing": schemas.to_landing_schema(schemas.BRONZE_RETAIL),
    "signal_landing": schemas.to_landing_schema(
        {"feed": "string", **schemas.CPI, **schemas.SIGNAL}
    ),
    "retail_extract": schemas.RETAIL_EXTRACT,
    "price_extract": schemas.PRICE_EXTRACT,
    "trend_extract": schemas.TREND_EXTRACT,
    "champion_trees": schemas.TREE,
    "prediction_history": schemas.PREDICTION,
    "forecast_overrides": schemas.OVERRIDE,
    "model_runs": schemas.RUN,
    "agent_exchanges": schemas.EXCHANGE,
    "tool_calls": schemas.TOOL_CALL,
    "eval_cases": schemas.EVAL_CASE,
}

# Process a backlog in micro-batches of about this size, so only one has to be reprocessed after a failure.
MAX_BYTES_PER_TRIGGER = 256 * 2**30


def read_input(
    spark: SparkSession, folder: str, name: str, optional: bool = False
) -> DataFrame:
    """Read a full input table. Return an empty DataFrame if an optional table is missing."""
    path = f"{folder}/{name}.parquet"
    if optional and not files.exists(spark, path):
        return schemas.create_literal_df(spark, INPUT_SCHEMAS[name], [])
    return spark.read.schema(schemas.to_ddl(INPUT_SCHEMAS[name])).parquet(path)


def stream_input(
    spark: SparkSession,
    folder: str,
    name: str,
    update_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(schemas.to_ddl(INPUT_SCHEMAS[name])).options(
        **stream_options(update_bytes)
    )
    # A file stream accepts a folder or a glob but not a single file; the braces turn the name into a glob.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def stream_options(update_bytes: int) -> dict[str, int | str]:
    """Return the shared file stream options. The default `maxFileAge` skips files a week older than the newest."""
    return {"maxBytesPerTrigger": update_bytes, "maxFileAge": "36500d"}
