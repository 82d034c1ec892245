"""Line-level deduplication that removes boilerplate lines appearing on many distinct sites."""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
)

from tillcast.llm.documents import (
    pack_passthrough_columns,
    extract_host,
    evaluate_once,
    row_key,
    texts,
)
from tillcast.operators.relational import broadcast_if_small, lookup_join
from tillcast.sources.scratch import Store, materialize, scratch_tables

MIN_SITES = 8

# Log2 of the number of registers in a HyperLogLog (HLL) sketch.
SKETCH_BITS = 12

# Fall back to an exact count when an estimate is within this many standard errors of the threshold.
_SKETCH_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    site_col: str = "source",
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines that occur on at least `min_sites` distinct sites.

    Returns one row per input row with `doc_id`, the cleaned `text`, `others` (see `restore_document_columns`),
    `n_lines` and `n_removed`. Lines are trimmed before comparison, and blank lines are preserved. Repeats within
    a site count once. With `keep_first`, each line is retained in the document with the smallest `doc_id` that
    contains it, which preserves one copy of a syndicated article.

    Null or empty texts have no lines and are returned unchanged. Runtime is linear in text length. Rows without
    a site do not contribute to site counts but still have boilerplate removed. Rows with a null id never count
    as the first occurrence. Duplicate rows are treated identically, passthrough columns may have any name, and
    empty input returns an empty DataFrame.
    """
    keyed_docs = texts(docs, row=row_key(), site=extract_host(site_col))
    lines = keyed_docs.select(
        "row", "site", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(" \t\x0b\x0c\r"))).filter(
        col("line") != ""
    )
    with scratch_tables() as store:
        boilerplate = _find_boilerplate_lines(
            store(trimmed.withColumn("line", unhex(md5("line")))),
            min_sites,
            sketch_bits,
            store,
        )
        should_keep = coalesce(
            col("row.doc_id") == col("first_doc_id"), lit(False)
        ) & lit(keep_first)
        positions_to_remove = materialize(
            boilerplate.filter(~should_keep)
            .groupBy("row")
            .agg(collect_set("position").alias("cut"))
        )

    def rebuild_text(all_lines: Column) -> Column:
        positions_to_keep = array_except(sequence(lit(0), size(all_lines) - 1), "cut")
        return array_join(
            transform(positions_to_keep, lambda position: all_lines[position]), "\n"
        )

    text = col("text")
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    return (
        pack_passthrough_columns(docs, row=row_key())
        .join(broadcast_if_small(positions_to_remove), "row", "left")
        .select(
            "doc_id",
            when(col("cut").isNull(), text)
            .otherwise(evaluate_once(split(text, "\n"), rebuild_text))
            .alias("text"),
            "others",
            when(text != "", newline_count + 1)
            .otherwise(0)
            .cast("long")
            .alias("n_lines"),
            coalesce(array_size("cut"), lit(0)).cast("long").alias("n_removed"),
        )
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int, store: Store
) -> DataFrame:
    """Return all occurrences of lines found on at least `min_sites` sites, with each line's `first_doc_id`.

    Each task builds partial HLL sketches of the sites and the aggregation merges them, so a line on a million
    sites needs only a few kilobytes. Exact distinct counts are computed only for estimates near the threshold.
    """
    margin = (
        ceil(_SKETCH_MARGIN_STD_ERRORS * 1.04 / sqrt(2**sketch_bits) * min_sites) + 1
    )
    first_doc_id = F.min("row.doc_id").alias("first_doc_id")
    approx_sites = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias(
        "sites"
    )
    site_counts = store(
        lines.groupBy("line")
        .agg(approx_sites, first_doc_id)
        .filter(col("sites") >= min_sites - margin)
    )
    candidates = store(
        lookup_join(lines, site_counts, ["line"], ["row", "position"]).filter(
            col("sites").isNotNull()
        )
    )
    near_threshold = candidates.filter(col("sites") <= min_sites + margin).groupBy(
        "line"
    )
    false_positives = store(
        near_threshold.agg(count_distinct("site").alias("exact")).filter(
            col("exact") < min_sites
        )
    )
    return lookup_join(
        candidates, false_positives, ["line"], ["row", "position"]
    ).filter(col("exact").isNull())
