"""Merkle trees over document paragraphs and sections, built using only column expressions.

Each line is a paragraph. Sections use content-defined chunking: they end after a blank line or a paragraph selected
by its hash (one in four). Text without blank lines still has sections, and insertions leave other sections intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    split,
    struct,
    substr,
    transform,
    when,
)

from tillcast.llm.documents import WORD_PATTERN, evaluate_once, texts
from tillcast.operators.relational import union_all
from tillcast.sources.scratch import materialize

_HASH_DIGITS = 64


def merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree as a struct, treating null as empty. Roots match if and only if the texts do.

    `paragraphs` holds each paragraph's SHA-256 `hash` and length (`chars`). `sections` holds each section's `hash`
    and the 0-based indices of its `first` and `last` paragraphs. `root` is the hash of the section hashes.
    """

    def build_leaf(line: Column) -> Column:
        return struct(
            _hash_node("paragraph", line).alias("hash"), length(line).alias("chars")
        )

    def build_tree(lines: Column, paragraphs: Column) -> Column:
        def is_section_end(index: Column) -> Column:
            return (
                (index == F.size(lines) - 1)
                | (paragraphs[index]["hash"] < "4")
                | ~lines[index].rlike(WORD_PATTERN)
            )

        def build_section(first: Column, last: Column) -> Column:
            hashes = array_join(
                transform(
                    sequence(first, last), lambda index: paragraphs[index]["hash"]
                ),
                "",
            )
            return struct(
                _hash_node("section", hashes).alias("hash"),
                first.alias("first"),
                last.alias("last"),
            )

        def build_sections(ends: Column) -> Column:
            return transform(
                ends,
                lambda last, i: build_section(
                    coalesce(get(ends, i - 1) + 1, lit(0)), last
                ),
            )

        def build_root(sections: Column) -> Column:
            root = _hash_node("root", array_join(sections["hash"], ""))
            return struct(
                root.alias("root"),
                sections.alias("sections"),
                paragraphs.alias("paragraphs"),
            )

        return evaluate_once(
            evaluate_once(
                F.filter(sequence(lit(0), F.size(lines) - 1), is_section_end),
                build_sections,
            ),
            build_root,
        )

    all_lines = split(coalesce(text, lit("")), "\n")
    return evaluate_once(
        all_lines,
        lambda lines: evaluate_once(
            transform(lines, build_leaf), lambda leaves: build_tree(lines, leaves)
        ),
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the Merkle `tree` of its full text, in linear time and without a shuffle.

    Null text is treated as empty. Duplicate rows and rows with a null `doc_id` are preserved, other
    columns are ignored, and empty input yields an empty result.
    """
    return texts(docs).select("doc_id", merkle_tree(col("text")).alias("tree"))


def paragraph_similarity(left: Column, right: Column) -> Column:
    """Return the Dice similarity (0 to 1) of two trees' distinct paragraphs, weighted by character count."""

    def get_leaf_keys(tree: Column) -> Column:
        # Encode leaves as strings: Spark intersects strings by hashing, but compares structs pairwise.
        return array_distinct(
            transform(
                tree["paragraphs"], lambda leaf: concat(leaf["hash"], leaf["chars"])
            )
        )

    def count_chars(leaf_keys: Column) -> Column:
        sizes = transform(
            leaf_keys, lambda leaf: substr(leaf, lit(_HASH_DIGITS + 1)).cast("long") + 1
        )
        return aggregate(sizes, lit(0).cast("long"), lambda total, size: total + size)

    shared_chars = count_chars(
        array_intersect(get_leaf_keys(left), get_leaf_keys(right))
    )
    similarity = (
        2
        * shared_chars
        / (count_chars(get_leaf_keys(left)) + count_chars(get_leaf_keys(right)))
    )
    return when(left["root"] == right["root"], 1.0).otherwise(similarity)


def compare_versions(docs: DataFrame, **versions: Column) -> DataFrame:
    """Add a `fingerprint` of each row's `text` and compare it with each text column in `versions`.

    Each version adds its root hash as `<name>_fingerprint` and its `paragraph_similarity` as `near_<name>`.
    Null text is treated as empty, and text is never truncated. Existing columns with these names are
    overwritten; all other columns and all rows are preserved.
    """
    text_cols = {
        "fingerprint": col("text"),
        **{f"{name}_fingerprint": text for name, text in versions.items()},
    }
    trees_df = docs.withColumns(
        {name: merkle_tree(text) for name, text in text_cols.items()}
    )
    similarities = {
        f"near_{name}": paragraph_similarity(
            col("fingerprint"), col(f"{name}_fingerprint")
        )
        for name in versions
    }
    return trees_df.withColumns(similarities).withColumns(
        {name: col(name)["root"] for name in text_cols}
    )


def locate_edits(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two `fingerprint_documents` outputs at paragraph level, without reading the original text.

    Each row has a `doc_id`, a `change` (`removed` or `added`), and the `section` and `paragraph` indices in the
    version containing the paragraph. Only trees and sections whose hashes differ are expanded. Moved
    paragraphs are not reported; every paragraph of an added or deleted document is.
    Rows with the same `doc_id` are treated as one document, and rows with a null `doc_id` are skipped.
    """
    versions = {"removed": old_df, "added": new_df}
    combined_df = union_all(
        df.select("doc_id", "tree", lit(change).alias("change"))
        for change, df in versions.items()
    )
    trees_df = materialize(combined_df.filter(col("doc_id").isNotNull()))
    changed_df = materialize(
        _find_unmatched_nodes(trees_df.withColumn("hash", col("tree.root")))
    )

    def expand_section(section: Column) -> Column:
        indices = sequence(section["first"], section["last"])
        leaves = transform(indices, lambda index: col("tree.paragraphs")[index]["hash"])
        return struct(
            section["hash"].alias("hash"),
            section["first"].alias("first"),
            leaves.alias("leaves"),
        )

    exploded = posexplode(transform("tree.sections", expand_section)).alias(
        "section", "branch"
    )
    sections_df = changed_df.select("doc_id", "change", exploded).select(
        "doc_id", "change", "section", "branch.*"
    )
    paragraphs_df = _find_unmatched_nodes(sections_df).select(
        "doc_id",
        "change",
        "section",
        "first",
        posexplode("leaves").alias("place", "hash"),
    )
    paragraph_index = (col("first") + col("place")).alias("paragraph")
    return (
        _find_unmatched_nodes(paragraphs_df)
        .select("doc_id", "change", "section", paragraph_index)
        .distinct()
    )


def _find_unmatched_nodes(nodes_df: DataFrame) -> DataFrame:
    """Return nodes whose `hash` has no match in the other version of the same document."""
    opposite = (
        when(col("change") == "added", "removed").otherwise("added").alias("change")
    )
    return nodes_df.join(
        nodes_df.select("doc_id", "hash", opposite),
        ["doc_id", "hash", "change"],
        "left_anti",
    )


def _hash_node(level: str, content: Column) -> Column:
    """Hash `content` with a level prefix for domain separation, so text cannot collide with a list of hashes."""
    return sha2(concat(lit(f"{level}:"), content), 256)
