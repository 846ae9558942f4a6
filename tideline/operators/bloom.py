"""A Bloom filter stored as a table, for testing key membership against a history of any size.

The filter is split into 256-bit blocks, one per row, and each key maps to a single block. It is
built with an aggregation and probed with a join, so no process ever holds the whole filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tideline.functions.columns import all_of, columns

WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
# 16 bits allocated and 8 set per key: a false positive rate of about 1 in 700.
KEYS_PER_BLOCK = 16


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over the ``keys`` of ``df``, at just over two bytes per distinct key."""
    distinct_count = df.agg(approx_count_distinct(xxhash64(*columns(keys)))).first()[0]
    num_blocks = distinct_count // KEYS_PER_BLOCK + 1
    return (
        df.groupBy(_block_index(keys, num_blocks).alias("block"))
        .agg(*[bit_or(mask).alias(word) for word, mask in _bit_masks(keys).items()])
        .withColumn("blocks", lit(num_blocks).cast("long"))
    )


def probe_bloom_filter(
    df: DataFrame, bloom_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Flag each distinct key in ``df`` with ``maybe_known``; false means it is definitely new."""
    size_row = bloom_df.select("blocks").first()
    all_bits_set = all_of(
        col(word).bitwiseAND(mask) == mask for word, mask in _bit_masks(keys).items()
    )
    return (
        df.select(*columns(keys))
        .distinct()
        .join(
            bloom_df,
            _block_index(keys, size_row.blocks if size_row else 1) == col("block"),
            "left",
        )
        .select(*columns(keys), coalesce(all_bits_set, lit(False)).alias("maybe_known"))
    )


def _block_index(keys: Sequence[str], num_blocks: int) -> Column:
    return pmod(xxhash64(*columns(keys)), lit(num_blocks))


def _bit_masks(keys: Sequence[str]) -> dict[str, Column]:
    """Return a mask of two bits per word, chosen by a hash independent of the block hash."""
    bit_hash = xxhash64(lit("bits"), *columns(keys))

    def build_mask(hash_index: int) -> Column:
        position = (
            shiftrightunsigned(bit_hash, 6 * hash_index).bitwiseAND(63).cast("int")
        )
        return call_function("shiftleft", lit(1).cast("long"), position)

    return {
        word: build_mask(2 * i).bitwiseOR(build_mask(2 * i + 1))
        for i, word in enumerate(WORD_COLUMNS)
    }
