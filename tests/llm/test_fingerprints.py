"""Tests for text fingerprints and their distance and similarity scores."""

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from linkloom.llm import fingerprints
from linkloom.llm.blocks import get_bytes_and_offsets
from linkloom.llm.fingerprints import (
    MAX_DISTANCE,
    add_fingerprints,
    fingerprint_distance,
    fingerprint_similarity,
)
from linkloom.runtime.workspace import create_local_table
from tests.comparison import collect_rows
from tests.llm.corpora import make_documents, edge_case_rows, random_text


def fingerprint(text):
    return fingerprints._compute_fingerprints(pa.array([text or ""]))[0].as_py()


def unpack_two_bit_values(digest):
    high = int(digest[8:72], 16)
    low = int(digest[72:], 16)
    return [2 * (high >> bit & 1) + (low >> bit & 1) for bit in range(256)]


def test_bucket_counts_match_reference_implementation():
    texts = ["", "a", "héllo wörld", "", random_text(30, 1)]
    expected = np.zeros((len(texts), 256), int)
    for row, text in enumerate(texts):
        data = text.encode() + bytes(4)
        for start in range(len(data) - 4):
            for salt, pair in enumerate(
                combinations(data[start + 1 : start + 5], 2), start=1
            ):
                hashed = (
                    int.from_bytes([data[start], *pair, salt], "little")
                    * 0x9E3779B1
                    % 2**32
                )
                expected[row, (hashed ^ hashed >> 15) * 0x85EBCA6B % 2**32 >> 24] += 1
    assert (
        fingerprints._bucket_counts(*get_bytes_and_offsets(pa.array(texts))) == expected
    ).all()


def test_buckets_are_evenly_distributed_across_quartiles():
    assert all(
        60 <= n <= 68
        for n in np.bincount(unpack_two_bit_values(fingerprint(random_text(20_000, 1))))
    )


def test_fingerprint_is_independent_of_other_rows(spark):
    rows = collect_rows(
        add_fingerprints(make_documents(spark, edge_case_rows())).select(
            "text", "fingerprint"
        )
    )
    assert len(rows) == len(edge_case_rows())
    assert all(
        digest == fingerprint(text) and len(digest) == 136 for text, digest in rows
    )


def test_distance_matches_reference_implementation(spark):
    def expected_distance(left, right):
        header_diffs = [
            abs(a - b)
            for a, b in zip(bytes.fromhex(left[:8]), bytes.fromhex(right[:8]))
        ]
        body_distance = sum(
            (0, 1, 2, 6)[abs(a - b)]
            for a, b in zip(unpack_two_bit_values(left), unpack_two_bit_values(right))
        )
        return min(
            bool(header_diffs[0])
            + 6 * header_diffs[1]
            + 2 * (header_diffs[2] + header_diffs[3])
            + body_distance,
            MAX_DISTANCE,
        )

    texts = [
        "",
        "",
        "a",
        *[random_text(n_words, 1) for n_words in (50, 55, 90, 400)],
        "other words",
    ]
    pairs = list(pairwise(map(fingerprint, texts)))
    pairs_df = create_local_table(
        spark, [*pairs, (None, pairs[0][0])], "left STRING, right STRING"
    )
    scores = [
        score
        for (score,) in pairs_df.select(fingerprint_distance("left", "right")).collect()
    ]
    assert scores == [*[expected_distance(*pair) for pair in pairs], None]


def test_similarity_decreases_as_more_text_is_replaced(spark):
    original = random_text(600, 1)
    replacement = random_text(600, 2).translate(str.maketrans("0123456", "aeioust"))
    edited_texts = [
        original[:prefix_len] + replacement[prefix_len:]
        for prefix_len in (3300, 2400, 1200, 0)
    ]
    pairs = [
        (fingerprint(original), fingerprint(text)) for text in (original, *edited_texts)
    ]
    pairs_df = create_local_table(spark, pairs, "left STRING, right STRING")
    scores = [
        score
        for (score,) in pairs_df.select(
            fingerprint_similarity("left", "right")
        ).collect()
    ]
    assert scores[0] == 1 and scores[1] > 0.85 and 0 <= scores[-1] < 0.3
    assert all(previous > current for previous, current in pairwise(scores))


def test_empty_table(spark):
    assert add_fingerprints(make_documents(spark, [])).collect() == []
