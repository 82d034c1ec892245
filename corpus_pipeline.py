"""Five-stage pipeline from raw documents to packed training sequences. Each stage consumes the previous one's output.

Every stage except packing preserves its input columns, regardless of their names. Null, empty and blank texts
fail the quality rules; later stages pass them through unchanged. Rows with a null id or source are processed
normally. Duplicate rows are treated identically until near-duplicate removal keeps one row per id. Texts are
never truncated, ties are broken by the lowest `doc_id`, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillcast.llm.documents import (
    WORD_PATTERN,
    restore_document_columns,
    read_documents,
)
from tillcast.llm.line_dedup import remove_boilerplate
from tillcast.llm.near_dedup import drop_near_duplicates
from tillcast.llm.packing import pack_documents
from tillcast.llm.quality import filter_documents_by_quality
from tillcast.llm.queries import (
    EOS_TOKEN_ID,
    WORD_TOKENIZER_FILE,
    resolve_tokenizer_path,
)
from tillcast.llm.suffix_dedup import remove_repeated_passages
from tillcast.session import build_session
from tillcast.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a host where most documents fail."""
    return filter_documents_by_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove cross-site boilerplate lines from all but their first document, and drop documents this empties."""
    return _drop_emptied_documents(remove_boilerplate(docs, keep_first=True), docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 50+ words from all but their first document, and drop documents this empties."""
    return _drop_emptied_documents(remove_repeated_passages(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack related ones into 4096-token sequences, returning one row per chunk."""
    packed_df = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE), EOS_TOKEN_ID
    )
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("suffix_array_dedup", dedup_passages),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _drop_emptied_documents(deduped_df: DataFrame, docs: DataFrame) -> DataFrame:
    return restore_document_columns(
        deduped_df.filter((col("n_removed") == 0) | col("text").rlike(WORD_PATTERN)),
        docs,
    )


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Clean, deduplicate and pack the documents of a data folder."
    )
    parser.add_argument("folder", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run_pipeline(build_session(), options.folder).write.parquet(options.output)
