"""Bloom filter semi-joins that look up a few keys without shuffling the whole of a large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# The filter has at most 2 ** 22 64-bit words, enough for a few tens of millions of keys.
FILTER_WORDS_LOG2 = 22


def semi_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` occur in ``lookup``. The key types must match."""
    return bloom_filter_rows(df, lookup, keys).join(lookup, list(keys), "semi")


def bloom_filter_rows(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of ``df`` whose ``keys`` occur in ``lookup``, plus some false positives.

    ``lookup`` is aggregated into a Bloom filter of bounded size, which is broadcast. Exceeding
    the filter's capacity only raises the false positive rate.
    """
    key_hash = xxhash64(*keys)
    word_index = shiftrightunsigned(key_hash, 64 - FILTER_WORDS_LOG2)
    # A shift uses only the lowest six bits of its distance, so each of these sets one bit.
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", lit(1).cast("bigint"), F.hash(key_hash, lit(seed)))
        for seed in range(3)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "semi")
