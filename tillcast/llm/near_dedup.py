"""Near-duplicate clustering using SuperMinHash signatures, LSH banding, exact Jaccard verification and union-find.

Documents with identical shingle sets are first collapsed to one representative. LSH buckets with the same minimum
`doc_id` form a **candidate group** (the `circle` column). A **tile** is a bounded subset of a group. One task
compares all documents in a tile and returns a spanning forest rather than every matching pair.

Most groups fit in one tile. Oversized groups are hash-partitioned into tiles twice with different salts, which is
enough to connect a large cluster of near duplicates. Groups that remain disconnected are resolved exactly by prefix
filtering: similar sets must share one of their rarest shingles, and those that do are verified in block pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillcast.llm.arrays import counts_to_offsets, split_batches
from tillcast.llm.components import EDGE_SCHEMA, connected_components, union_find
from tillcast.llm.documents import deduplicate_by_doc_id, texts
from tillcast.llm.slot_counts import SLOT_BITS, count_slots
from tillcast.llm.superminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from tillcast.operators.relational import broadcast_if_small, lookup_join
from tillcast.sources.scratch import Store, materialize, scratch_tables

# For block sizing, a document counts as one unit per this many shingles, rounded up.
_SHINGLES_PER_SIZE_UNIT = 1000

# Maximum number of columns of a tile's document-by-shingle matrix held in memory at once.
_MATRIX_COLUMNS = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose word shingle sets have a Jaccard similarity of at least `percent`.

    With 32 bands of 5 slots, the LSH false negative rate is three in a million at 80% similarity and below one in
    a hundred million at 85%. `block_documents` only controls the amount of work per task.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_slots: int = 5
    block_documents: int = 256


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the cluster's smallest id) and `kept` for each document.

    ASCII letters are lowercased, and a text shorter than the shingle size forms a single shingle. Null, empty and
    blank texts never match, and long texts are not truncated. The similarity threshold is inclusive. Rows with
    the same id are deduplicated, keeping the maximum text. Rows with a null id never match, have a null component
    and are kept. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    return _cluster_documents(texts(deduplicate_by_doc_id(docs)), config)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one document per cluster, as selected by `group_near_duplicates`, with all columns unchanged."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = (
        _cluster_documents(texts(docs), config).filter(~col("kept")).select("doc_id")
    )
    keyed_docs = texts(docs, document=struct("*"))
    return keyed_docs.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    ).select("document.*")


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    with scratch_tables() as store:
        signatures = store(_compute_lsh_signatures(docs, config))
        eligible_docs = signatures.filter(
            (col("n_shingles") > 0) & col("doc_id").isNotNull()
        )
        digest_counts = eligible_docs.groupBy("digest").agg(
            F.min("doc_id").alias("node"), count("*").alias("copies")
        )
        duplicate_digests = store(digest_counts.filter("copies > 1").drop("copies"))
        node = when(col("doc_id").isNotNull(), coalesce("node", "doc_id"))
        nodes = lookup_join(
            signatures, duplicate_digests, ["digest"], ["doc_id"]
        ).withColumn("node", node)
        representatives = nodes.filter(
            (col("node") == col("doc_id")) & (col("n_shingles") > 0)
        )

        entries = representatives.select(
            "doc_id", "n_shingles", explode("bands").alias("bucket")
        )
        members = store(
            _build_candidate_groups(
                entries.withColumn("component", col("doc_id")), lit(True), store
            )
        )
        group_sizes = members.groupBy("circle").agg(
            _count_blocks(F.sum(_places()), config).alias("blocks")
        )
        members_with_blocks = lookup_join(
            members, store(group_sizes.filter("blocks > 1")), ["circle"], ["doc_id"]
        )
        candidates = store(
            docs.join(
                broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
            )
        )
        roots = connected_components(
            store(
                _verify_candidate_pairs(
                    _build_initial_tiles(members_with_blocks), candidates, config
                )
            )
        )

        unresolved = store(
            _find_unresolved_documents(
                members_with_blocks.filter("blocks > 1"), roots, store
            )
        )
        if not unresolved.isEmpty():
            unresolved_docs = store(
                candidates.join(broadcast_if_small(unresolved), "doc_id")
            )
            tiles = _build_exhaustive_tiles(
                _build_prefix_filter_groups(unresolved_docs, config, store),
                config,
                store,
            )
            roots = connected_components(
                roots.union(
                    store(_verify_candidate_pairs(tiles, unresolved_docs, config))
                )
            )

        nodes_with_roots = lookup_join(nodes.drop("bands"), roots, ["node"], ["doc_id"])
        clusters = nodes_with_roots.select(
            "doc_id", "n_shingles", coalesce("root", "node").alias("component_id")
        )
        return materialize(
            clusters.withColumn("kept", col("component_id").eqNullSafe(col("doc_id")))
        )


def _compute_lsh_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, shingle set `digest` and LSH band keys (`bands`)."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, sizes = build_shingle_sets(batch["text"], config.shingle_words)
            band_keys = compute_band_keys(
                compute_signatures(shingles, sizes, config.bands * config.band_slots),
                config.bands,
            )
            bands = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * config.bands,
                band_keys.view(np.int64).ravel(),
            )
            digests = [
                xxh3_128_digest(shingles[start:stop])
                for start, stop in pairwise(counts_to_offsets(sizes))
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": digests,
                    "bands": bands,
                }
            )

    return docs.mapInArrow(
        hash_batches, "doc_id long, n_shingles long, digest binary, bands array<long>"
    )


def _build_candidate_groups(
    entries: DataFrame, can_match: Column, store: Store
) -> DataFrame:
    """Return the members of each candidate group, built from buckets that span more than one `component`.

    The `can_match` predicate can filter entries on `fewest_shingles`, the minimum set size in their bucket.
    """
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("circle"),
        F.min("n_shingles").alias("fewest_shingles"),
        (F.min("component") < F.max("component")).alias("mixed"),
    )
    joined = lookup_join(
        entries, store(bucket_stats.filter("mixed")), ["bucket"], ["doc_id"]
    )
    return (
        joined.filter(col("mixed") & can_match)
        .select("circle", "doc_id", "n_shingles", "component")
        .distinct()
    )


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to its group's single tile if `blocks` is null, or to two salted tiles otherwise."""
    salted_tiles = [
        xxhash64(
            "circle",
            lit(salt),
            pmod(xxhash64("doc_id", "circle", lit(salt)), col("blocks")),
        )
        for salt in range(2)
    ]
    tiles = when(col("blocks").isNull(), array(xxhash64("circle"))).otherwise(
        array(*salted_tiles)
    )
    return members.select("doc_id", explode(tiles).alias("tile"))


def _find_unresolved_documents(
    oversized_groups: DataFrame, roots: DataFrame, store: Store
) -> DataFrame:
    """Return `doc_id` and `component` for documents in oversized groups that still span multiple components."""
    members_with_roots = lookup_join(
        oversized_groups,
        roots.withColumnRenamed("node", "doc_id"),
        ["doc_id"],
        ["circle"],
    )
    members = members_with_roots.select(
        "circle", "doc_id", coalesce("root", "doc_id").alias("component")
    )
    group_stats = members.groupBy("circle").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    joined = lookup_join(
        members, store(group_stats.filter("mixed")), ["circle"], ["doc_id"]
    )
    return joined.filter("mixed").select("doc_id", "component").distinct()


def _build_prefix_filter_groups(
    unresolved_docs: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Build candidate groups that cover every similar pair of unresolved documents from different components.

    With shingles sorted by ascending frequency, two sets collide in the bucket of their first shared shingle.
    Their overlap is bounded by the suffix length of either set from that point, so only a prefix of each set
    needs indexing. This excludes the common passages that skewed the LSH buckets. The filter is exact for any
    ordering that is consistent across tasks, so hash collisions in the frequency counts are acceptable.
    """

    def extract_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in split_batches(batches):
            yield build_shingle_sets(batch["text"], config.shingle_words)[
                0
            ] % 2**SLOT_BITS

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, sizes = build_shingle_sets(batch["text"], config.shingle_words)
            doc_indices, counts = (
                np.repeat(np.arange(len(sizes)), sizes),
                frequencies[shingles % 2**SLOT_BITS],
            )
            order = np.lexsort((shingles, counts, doc_indices))
            suffix_lengths = counts_to_offsets(sizes)[doc_indices + 1] - np.arange(
                len(order)
            )
            in_prefix = (100 * suffix_lengths >= threshold_pct * sizes[doc_indices]) & (
                counts[order] > 1
            )
            doc_columns = {
                name: batch[name].take(doc_indices[in_prefix])
                for name in ("doc_id", "component")
            }
            buckets = shingles[order[in_prefix]].view(np.int64)
            yield pa.record_batch(
                {
                    **doc_columns,
                    "n_shingles": sizes[doc_indices[in_prefix]],
                    "bucket": buckets,
                    "left": suffix_lengths[in_prefix],
                }
            )

    threshold_pct = config.percent
    frequencies = count_slots(unresolved_docs, extract_slots).astype(np.float32)
    schema = "doc_id long, component long, n_shingles long, bucket long, left long"
    entries = store(unresolved_docs.mapInArrow(extract_prefixes, schema))
    can_match = (100 + threshold_pct) * col("left") >= threshold_pct * (
        col("n_shingles") + col("fewest_shingles")
    )
    return store(_build_candidate_groups(entries, can_match, store))


def _build_exhaustive_tiles(
    members: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Build two-block tiles that cover all pairs in each group, except pairs within its largest component."""
    component_sizes = members.groupBy("circle", "component").agg(
        F.sum(_places()).alias("places")
    )
    group_stats = component_sizes.groupBy("circle").agg(
        max_by("component", struct("places", "component")).alias("largest"),
        _count_blocks(F.max("places"), config).alias("inner_blocks"),
        _count_blocks(F.sum("places") - F.max("places"), config).alias("outer_blocks"),
    )
    inner_blocks = col("inner_blocks")
    outer_blocks = col("outer_blocks")
    members_with_blocks = lookup_join(
        members, store(group_stats.filter(outer_blocks > 0)), ["circle"], ["doc_id"]
    ).filter(outer_blocks > 0)
    in_largest = col("component") == col("largest")
    doc_hash = xxhash64("doc_id")
    block = when(in_largest, outer_blocks + pmod(doc_hash, inner_blocks)).otherwise(
        pmod(doc_hash, outer_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1,
    )
    tile = xxhash64("circle", least(block, "partner"), greatest(block, "partner"))
    paired = members_with_blocks.withColumn("partner", explode(partner_blocks)).filter(
        col("partner") != block
    )
    return paired.select("doc_id", tile.alias("tile"))


def _verify_candidate_pairs(
    tiles: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges connecting the documents in each tile whose exact Jaccard similarity meets the threshold."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        shingles, sizes = build_shingle_sets(tile["text"], config.shingle_words)
        intersections = _intersection_sizes(shingles, sizes)
        left, right = np.nonzero(
            np.triu(
                100 * intersections
                >= config.percent * (sizes + sizes[:, None] - intersections),
                1,
            )
        )
        doc_ids = tile["doc_id"].to_numpy()
        return union_find(doc_ids[left], doc_ids[right])

    return (
        docs.join(broadcast_if_small(tiles), "doc_id")
        .groupBy("tile")
        .applyInArrow(verify_tile, EDGE_SCHEMA)
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying their incidence matrix by its transpose."""
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts[codes] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[codes[is_shared]]
    n_columns = np.count_nonzero(counts > 1)
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        matrix = np.zeros(
            (len(sizes), min(_MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (matrix @ matrix.T).astype(np.int64)
    return intersections


def _places() -> Column:
    return ceil(col("n_shingles") / _SHINGLES_PER_SIZE_UNIT)


def _count_blocks(size_units: Column, config: SimilarityConfig) -> Column:
    return ceil(size_units / config.block_documents)
