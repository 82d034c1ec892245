"""A Bloom filter that finds the rows of a large table that cannot match another table, without shuffling them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from tillcast.sources.schemas import Schema

# Maximum number of 64-bit words in the broadcast filter. The false positive rate rises beyond a few million keys.
BITMAP_WORDS = 2**19


def split_by_keys(
    df: DataFrame, other_df: DataFrame, key_schema: Schema
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible key matches with `other_df` and definite non-matches. Equal keys stay together."""
    key_hash = xxhash64(
        *(col(name).cast(data_type) for name, data_type in key_schema.items())
    )
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    word_index = key_hash.bitwiseAND(BITMAP_WORDS - 1)
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bitmap_df = broadcast(
        other_df.groupBy(word_index.alias("filter_word")).agg(
            bit_or(key_mask).alias("filter_bits")
        )
    )
    might_match = (word_index == col("filter_word")) & (
        key_mask.bitwiseAND(bitwise_not("filter_bits")) == 0
    )
    return df.join(bitmap_df, might_match, "left_semi"), df.join(
        bitmap_df, might_match, "left_anti"
    )
