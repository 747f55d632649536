"""Locality-sensitive fingerprints based on the quartiles of hashed byte-triplet counts.

Each five-byte sliding window yields six triplets, which are hashed into 256 buckets. A fingerprint
encodes the quartile of each bucket's count, so a small edit changes only a few bits.
The scheme follows Oliver, Cheng and Chen, "TLSH: A Locality Sensitive Hash" (2013), but uses its
own hash function and layout and accepts texts of any length.

A fingerprint is 136 hex digits: one byte each for a checksum, the log of the length and the ratios
of the first and second quartiles to the third, followed by the buckets' high and low bit planes.
"""

from __future__ import annotations

import zlib
from functools import reduce
from itertools import combinations, pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    conv,
    isnotnull,
    least,
    lit,
    substring,
    when,
)

from linkloom.llm.blocks import get_bytes_and_offsets, map_texts

N_BUCKETS = 256
WINDOW = 5
HEADER_BYTES = 4
# The length byte increases by one each time the length grows by this factor.
LENGTH_STEP = 1.25
RATIO_LEVELS = 16

# Distance added per unit of difference in the length byte and in each quartile ratio.
LENGTH_PENALTY, RATIO_PENALTY = 6, 2
# Each bucket adds the difference between its two quartile codes, doubled for opposite extremes.
# This averages 26/16 for unrelated texts, so the distance is capped at that level.
MAX_DISTANCE = N_BUCKETS * 26 // 16

# Odd 32-bit hash multipliers with well-distributed bits.
_SPREAD = np.uint32(0x9E3779B1)
_STIR = np.uint32(0x85EBCA6B)
# This block size keeps the arrays for all six passes in the CPU cache.
_BLOCK_BYTES = 1 << 15


def add_fingerprints(
    docs: DataFrame, text: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of column ``text`` as ``name``, replacing any column of that name.

    Identical texts have identical fingerprints, and null is treated as an empty string. Rows are
    processed independently without a shuffle, so ids, duplicate rows and empty input need no
    special handling.
    """
    return docs.withColumn(
        name, map_texts(text, _compute_fingerprints, "string", _BLOCK_BYTES)
    )


def fingerprint_distance(left: Column | str, right: Column | str) -> Column:
    """Return the distance between two fingerprints: 0 only if equal, at most ``MAX_DISTANCE``."""
    checksum_diff, length_diff, q1_ratio_diff, q2_ratio_diff = (
        F.abs(_parse_hex_field(left, offset, 1) - _parse_hex_field(right, offset, 1))
        for offset in range(HEADER_BYTES)
    )
    terms = [
        (checksum_diff > 0).cast("int"),
        LENGTH_PENALTY * length_diff,
        RATIO_PENALTY * (q1_ratio_diff + q2_ratio_diff),
    ]
    plane_bytes = N_BUCKETS // 8
    for offset in range(HEADER_BYTES, HEADER_BYTES + plane_bytes, 4):
        high = _parse_hex_field(left, offset, 4)
        low = _parse_hex_field(left, offset + plane_bytes, 4)
        high_differs = high.bitwiseXOR(_parse_hex_field(right, offset, 4))
        low_differs = low.bitwiseXOR(_parse_hex_field(right, offset + plane_bytes, 4))
        both_differ = high_differs.bitwiseAND(low_differs)
        # If both bits differ, the quartiles are the extremes (distance 6) or the middle two (1).
        middle_mask = both_differ.bitwiseAND(high.bitwiseXOR(low))
        terms.append(
            2 * bit_count(high_differs)
            + bit_count(low_differs)
            + 3 * bit_count(both_differ)
            - 5 * bit_count(middle_mask)
        )
    both_non_null = isnotnull(left) & isnotnull(right)
    return when(both_non_null, least(reduce(add, terms), lit(MAX_DISTANCE)))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return a similarity from 0 (unrelated) to 1 (equal), or null if either input is null."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def _parse_hex_field(
    fingerprint: Column | str, first_byte: int, n_bytes: int
) -> Column:
    return conv(substring(fingerprint, 2 * first_byte + 1, 2 * n_bytes), 16, 10).cast(
        "long"
    )


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    data, offsets = get_bytes_and_offsets(texts)
    counts = _bucket_counts(data, offsets)
    quartiles = np.sort(counts)[
        :, [N_BUCKETS * quartile // 4 - 1 for quartile in (1, 2, 3)]
    ]
    quartile_codes = (counts[:, None, :] > quartiles[:, :, None]).sum(
        axis=1, dtype=np.uint8
    )
    fields = [
        [zlib.crc32(data[start:end]) & 0xFF for start, end in pairwise(offsets)],
        np.log1p(np.diff(offsets)) // np.log(LENGTH_STEP),
        RATIO_LEVELS * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1),
        np.packbits(quartile_codes >> 1, axis=1),
        np.packbits(quartile_codes & 1, axis=1),
    ]
    digests = np.column_stack(fields).astype(np.uint8)
    return pa.array([digest.tobytes().hex() for digest in digests], pa.string())


def _bucket_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of bucket counts per text, zero-padding so that every byte starts a window."""
    n_texts = len(offsets) - 1
    pad_positions = np.repeat(offsets[1:], WINDOW - 1)
    padded = np.insert(data, pad_positions, 0).astype(np.uint32)
    n_windows = len(padded) - WINDOW + 1
    row_offsets = np.repeat(
        np.arange(n_texts) * N_BUCKETS, np.diff(offsets) + WINDOW - 1
    )
    # Windows that start in the padding are counted in an extra row, which is discarded.
    row_offsets[pad_positions + np.arange(len(pad_positions))] = n_texts * N_BUCKETS
    first, *others = (padded[shift : shift + n_windows] for shift in range(WINDOW))
    counts = np.zeros((n_texts + 1) * N_BUCKETS, np.int64)
    for salt, (second, third) in enumerate(combinations(others, 2), start=1):
        mixed = (first | second << 8 | third << 16 | np.uint32(salt << 24)) * _SPREAD
        buckets = (mixed ^ mixed >> 15) * _STIR >> 24
        counts += np.bincount(row_offsets[:n_windows] + buckets, minlength=len(counts))
    return counts.reshape(-1, N_BUCKETS)[:n_texts]
