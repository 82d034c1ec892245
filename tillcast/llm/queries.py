"""Predefined queries that each apply one operator to the full `documents` table in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    btrim,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    to_json,
    trim,
)

from tillcast.llm import byte_bpe
from tillcast.llm.documents import WHITESPACE_PATTERN, read_documents
from tillcast.llm.language_id import fit_language_model, identify_languages
from tillcast.llm.license_texts import COMMON_LICENSE_NAMES
from tillcast.llm.licenses import scan_licenses
from tillcast.llm.line_dedup import remove_boilerplate
from tillcast.llm.near_dedup import SimilarityConfig, group_near_duplicates
from tillcast.llm.packing import pack_documents
from tillcast.llm.quality import evaluate_document_quality
from tillcast.llm.substring_dedup import remove_repeated_substrings
from tillcast.llm.suffix_dedup import remove_repeated_passages
from tillcast.session import changed_settings
from tillcast.sources.scratch import materialize

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def statement(name: str) -> str:
    """Read the DuckDB statement in `<name>.sql` next to this module. It queries a view named `documents`."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with digests of its token ids and their decoded bytes."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    ids = col("ids")
    digests_df = byte_bpe.encode(read_documents(spark, data_dir), ranks).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(btrim(to_json(ids), lit("[]")), 256).alias("ids_sha256"),
        sha2(byte_bpe.decode(ids, ranks), 256).alias("decoded_sha256"),
    )
    with changed_settings(spark, byte_bpe.SMALL_BATCH_CONF):
        return materialize(digests_df)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word windows seen in an earlier document, and hash the remaining words."""
    normalized_text = trim(
        regexp_replace("text", rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256")
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", digest
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in eight or more sources and return each document's text and removed line count."""
    return remove_boilerplate(read_documents(spark, data_dir)).drop("others")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. The `base` columns cover mentions of the four most common ones."""
    base_matches = F.filter(
        "matches", lambda match: match["name"].isin(*COMMON_LICENSE_NAMES)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is kept, and the results for its host."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    result_cols = "base_failed", "kept", "host", "host_failure_rate", "host_rejected"
    return evaluate_document_quality(read_documents(spark, data_dir)).select(
        "doc_id", *metric_cols, *result_cols
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and token id checksum."""
    pieces_df = pack_documents(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-duplicate groups by linking documents that share 85 percent of their three-word shingles."""
    return group_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words seen in an earlier document and return the text and removed spans."""
    return remove_repeated_passages(read_documents(spark, data_dir)).drop("others")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
