"""Synthetic test documents and pure-Python reference implementations of the corpus operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Names that collide with the operators' own columns, plus two that require escaping.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "others",
        "chunk",
        "salt",
        "count",
        "place",
        "kept",
        "host",
        "site",
        "line",
        "cut",
        "node",
        "tile",
    ),
    *(
        "shard",
        "ids",
        "tree",
        "document",
        "n_words",
        "n_removed",
        "score",
        "c0",
        "a.b",
        "with `ticks`",
    ),
)


def make_random_text(seed: int, num_words: int, line_words: int = 0) -> str:
    """Generate random words from a vocabulary large enough to avoid accidental n-gram overlap between texts."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 9)))
        for _ in range(num_words)
    ]
    step = line_words or max(num_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


LONG_TEXT = make_random_text(999, 120_000, line_words=6)

# Edge cases that every operator must handle: nulls, blanks, a very long text, and duplicate rows and ids.
EDGE_CASE_ROWS = [
    (-5, None),
    (900, ""),
    (901, " \t\r\n\x0b\x0c "),
    (902, "one"),
    (903, "Ünï 店🙂\u00a0\u2003x\x00\x01\x1f y\u0301 İß " + "w" * 70),
    (904, LONG_TEXT),
    (905, make_random_text(905, 60)),
    (905, make_random_text(905, 60)),
    (None, make_random_text(906, 60)),
    (None, None),
    (2**62 + 1, make_random_text(907, 60)),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text[, source[, lang]])` tuples."""
    records = [dict(zip(("doc_id", "text", "source", "lang"), row)) for row in rows]
    records_with_length = [
        {**row, "n_chars": None if row["text"] is None else len(row["text"])}
        for row in records
    ]
    return table(spark, DOCUMENT_SCHEMA, records_with_length)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*(lit(name).alias(name) for name in CONFLICTING_COLUMNS), "*")


def write_data_folder(docs: DataFrame, data_dir) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return conn.sql(sql).to_arrow_table()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_substring_dedup(
    rows: Sequence[Sequence], window: int
) -> list[tuple[int | None, int, int, str]]:
    """Remove n-grams seen in an earlier document; return each row's id, word count, removed count and remaining text."""
    tokenized = [
        (float("inf") if row[0] is None else row[0], split_words(row[1]))
        for row in rows
    ]
    first_seen: dict[str, float] = {}
    for sort_key, words in sorted(tokenized):
        for start in range(len(words) - window + 1):
            first_seen.setdefault(" ".join(words[start : start + window]), sort_key)
    result = []
    for row, (sort_key, words) in zip(rows, tokenized):
        starts = [
            i
            for i in range(len(words) - window + 1)
            if first_seen[" ".join(words[i : i + window])] < sort_key
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result.append((row[0], len(words), len(removed_positions), deduped_text))
    return result


def reference_near_duplicate_groups(
    rows: Sequence[Sequence], shingle_size: int, threshold_pct: int
) -> Counter:
    """Compare all pairs by Jaccard similarity; return each id with its shingle count, component and keep flag."""
    shingles = {}
    for doc_id, text in rows:
        words = split_words(lower_ascii(text))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}
    component = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted((component[left], component[right]))
            component = {
                doc_id: low if root == high else root
                for doc_id, root in component.items()
            }
    return Counter(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in component.items()
    )
