"""Compute shingle sets and their SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillcast.llm.arrays import mix64, counts_to_offsets, concat_ranges
from tillcast.llm.words import ASCII_LOWER, HASH_BASES, WordBatch

_EMPTY_SLOT = np.iinfo(np.uint64).max


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, and the size of each set.

    ASCII letters are lowercased. A text with fewer than `width` words yields one shingle, or none if it has no words.
    """
    words = WordBatch(texts, ASCII_LOWER)
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingles = words.hash_runs(
        concat_ranges(words.offsets[:-1], counts),
        np.repeat(np.minimum(words.counts, width), counts),
    )
    offsets = counts_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], np.diff(counts_to_offsets(is_first)[offsets])


def compute_signatures(
    elements: np.ndarray, set_sizes: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return one signature of `num_slots` values per set.

    The probability that two sets agree in a slot equals their Jaccard similarity. Each element generates its own
    permutation of the slots and assigns the slot of rank `j` the value `j` plus a random fraction; each slot
    keeps its minimum. This stops one element from dominating many slots by chance, which reduces the variance.
    A higher rank never replaces a lower one, so a set can stop early once all its slots are filled, and a large
    set needs only the first rank of each element.
    """
    signatures = np.full((len(set_sizes), num_slots), _EMPTY_SLOT)
    active_sets = np.flatnonzero(set_sizes)
    set_ids = np.repeat(np.arange(len(set_sizes)), set_sizes)
    permutations = rows = None
    for rank in range(num_slots):
        random_bits = mix64(elements + (rank + 1) * HASH_BASES[0] % 2**64)
        swap_indices = rank + (
            (random_bits & 0xFFFFFF) * (num_slots - rank) >> 24
        ).astype(np.int64)
        target_slots = (
            swap_indices if permutations is None else permutations[rows, swap_indices]
        )
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * num_slots + target_slots,
            random_bits >> 24 | rank << 40,
        )

        has_empty_slots = (signatures[active_sets] == _EMPTY_SLOT).any(axis=1)
        if not has_empty_slots.any():
            break
        if not has_empty_slots.all():
            is_active = np.repeat(has_empty_slots, set_sizes[active_sets])
            active_sets = active_sets[has_empty_slots]
            elements = elements[is_active]
            set_ids = set_ids[is_active]
            swap_indices = swap_indices[is_active]
            rows = None if rows is None else rows[is_active]
        if permutations is None:
            rows = np.arange(len(elements))
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)),
                (len(elements), 1),
            )
        permutations[rows, swap_indices] = permutations[rows, rank]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal LSH bands and hash each band together with its index."""
    bands = signatures.reshape(len(signatures), num_bands, -1)
    keys = np.arange(num_bands, dtype=np.uint64) * HASH_BASES[1]
    for slot in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, slot])
    return keys
