"""Shared helpers for document DataFrames: column projection, row keys and word splitting."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    row_number,
    struct,
    transform,
    trim,
    xxhash64,
)

from tillcast.llm.arrays import ROW_OVERHEAD_BYTES

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Captures the host of a URL or bare domain, excluding the scheme, user info, leading `www.`, port and path.
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def texts(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select `doc_id` as a long, `text` as a string, and `extra_cols`. Dropping the rest avoids name collisions."""
    columns = {
        "doc_id": col("doc_id").cast("long"),
        "text": col("text").cast("string"),
        **extra_cols,
    }
    return docs.select(*(column.alias(name) for name, column in columns.items()))


def pack_passthrough_columns(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Like `texts`, but also pack all columns except `text` into an `others` struct for `restore_document_columns`."""
    passthrough = [
        _quoted_col(name).alias(f"c{i}")
        for i, name in enumerate(docs.columns)
        if name.lower() != "text"
    ]
    return texts(docs, others=struct(*passthrough), **extra_cols)


def restore_document_columns(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Restore the columns of `original_df` from `text` and `others`, recomputing `n_chars`."""
    overrides = {"text": col("text"), "n_chars": length("text").cast("long")}
    indexed_cols = enumerate(original_df.columns)
    return packed_df.select(
        *(
            overrides.get(name.lower(), col(f"others.c{i}")).alias(name)
            for i, name in indexed_cols
        )
    )


def row_key(*extra_cols: Column) -> Column:
    """Build a non-null key that is equal for rows with the same `doc_id`, `text` and `extra_cols` values."""
    content_hash = xxhash64(
        col("text").isNull(), col("text").cast("string"), *extra_cols
    )
    return struct(
        col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically greatest text per `doc_id`. All rows with a null ID are kept.

    Checks the ID column for duplicates first, to avoid shuffling text when the IDs are already unique.
    """
    with_id_df = docs.filter(col("doc_id").isNotNull())
    if with_id_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    deduped_df = (
        texts(with_id_df, row=struct("*"))
        .withColumn("place", row_num)
        .filter("place = 1")
        .select("row.*")
    )
    return deduped_df.union(docs.filter(col("doc_id").isNull()))


def estimate_corpus_bytes(docs: DataFrame) -> int:
    """Estimate corpus size as total text bytes plus a per-row overhead, for partitioning work evenly."""
    text_bytes, row_count = (
        texts(docs).agg(F.sum(octet_length("text")), count("*")).first()
    )
    return (text_bytes or 0) + row_count * ROW_OVERHEAD_BYTES


def extract_host(source_col: str) -> Column:
    """Extract the lowercase host from a column of URLs or domains, or null if there is none."""
    return nullif(
        regexp_extract(
            lower(trim(_quoted_col(source_col).cast("string"))), _HOST_PATTERN, 1
        ),
        lit(""),
    )


def split_on_whitespace(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Spark may otherwise recompute it per element inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def _quoted_col(name: str) -> Column:
    return col("`{}`".format(name.replace("`", "``")))
