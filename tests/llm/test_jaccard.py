"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkloom.llm import jaccard, shingles
from linkloom.llm.jaccard import (
    JaccardConfig,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
)
from linkloom.llm.tiles import compute_bitmap_signature
from tests.comparison import collect_rows
from tests.llm.corpora import (
    ascii_lower,
    row_multiset,
    make_documents,
    edge_case_rows,
    random_text,
    split_words,
)


def shingle_set(text, width=5):
    words = split_words(ascii_lower(text or ""))
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def meets_jaccard_threshold(left, right, percent=80):
    sizes = sorted((len(left), len(right)))
    if not left or 100 * sizes[0] < percent * sizes[1]:
        return False
    return 100 * len(left & right) >= percent * len(left | right)


def expected_groups(rows):
    shingle_sets = [shingle_set(text) for _, text in rows]
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if groups[i] != groups[j] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j]
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    doc_id_order = sorted(
        range(len(rows)), key=lambda idx: (rows[idx][0] is None, rows[idx][0] or 0)
    )
    representatives = {groups[idx]: idx for idx in reversed(doc_id_order)}
    return Counter(
        (
            rows[idx][0],
            len(shingle_sets[idx]),
            rows[representatives[group]][0],
            representatives[group] == idx,
        )
        for idx, group in enumerate(groups)
    )


def make_near_duplicate_texts(seed):
    """Generate text clusters by random edits and truncation, so many pairs are near the threshold."""
    rng, texts = random.Random(seed), []
    for cluster in range(12):
        versions = [random_text(rng.randrange(6, 120), seed=cluster).split()]
        for _ in range(15):
            words = list(rng.choice(versions[-4:]))
            words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
            versions.append(words[: max(3, len(words) - rng.randrange(6))])
        footer = " the same footer on every page" * (cluster % 2)
        texts += [" ".join(words) + footer for words in versions]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_brute_force_on_edge_cases(spark):
    base_words = random_text(24, seed=500).split()
    rows = [
        *make_near_duplicate_texts(1),
        *edge_case_rows(),
        # Sets of 20, 16 and 12 shingles: the first two are exactly at the similarity threshold.
        *[(600 + n_words, " ".join(base_words[:n_words])) for n_words in (24, 20, 16)],
        (700, "Two  Words"),
        (701, "two\twords\n"),
        (702, "words two"),
        (703, "É"),
        (704, "é"),
    ]
    result_df = find_near_duplicate_groups(make_documents(spark, rows))
    assert row_multiset(
        result_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == expected_groups(rows)


def test_groups_match_brute_force_with_small_tiles_and_hot_keys(
    spark, hot_keys, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_WEIGHT", 3 * jaccard.MIN_SET_WEIGHT)
    monkeypatch.setattr(shingles, "BUCKET_TEXT_BYTES", 3000)
    rows = [
        *make_near_duplicate_texts(2),
        *[(1000 + i, random_text(30, seed=7)) for i in range(90)],
    ]
    result_df = find_near_duplicate_groups(make_documents(spark, rows))
    assert row_multiset(
        result_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == expected_groups(rows)


def test_pairs_include_all_matches_between_distinct_shingle_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_WEIGHT", 5 * jaccard.MIN_SET_WEIGHT)
    rows = make_near_duplicate_texts(3)
    pairs_df, members_df = find_near_duplicate_pairs(
        make_documents(spark, rows), JaccardConfig(width=3, percent=65)
    )
    min_id_by_set = {shingle_set(text, 3): doc_id for doc_id, text in reversed(rows)}
    assert dict(collect_rows(members_df)) == {
        doc_id: min_id_by_set[shingle_set(text, 3)] for doc_id, text in rows
    }
    assert sorted(collect_rows(pairs_df)) == sorted(
        (*sorted((min_id_by_set[left], min_id_by_set[right])), len(left & right))
        for left, right in combinations(min_id_by_set, 2)
        if meets_jaccard_threshold(left, right, 65)
    )


def test_near_duplicates_and_shared_passages_need_few_tile_assignments(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_WEIGHT", 20 * jaccard.MIN_SET_WEIGHT)
    assignment_counts = []
    original_run_tiles = jaccard._run_tiles

    def run_tiles_spy(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_run_tiles(assignments_df, *args)

    monkeypatch.setattr(jaccard, "_run_tiles", run_tiles_spy)
    near_duplicates = [(i, f"{random_text(100, seed=1)} tail{i}") for i in range(500)]
    shared_passage_rows = [
        (i, f"{random_text(60, seed=2)} {random_text(40, i)}") for i in range(500, 1500)
    ]
    result_df = find_near_duplicate_groups(
        make_documents(spark, near_duplicates + shared_passage_rows)
    )
    assert row_multiset(result_df, "component_id") == {(0,): 500} | {
        (i,): 1 for i, _ in shared_passage_rows
    }
    assert sum(assignment_counts) < 600


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


@given(st.sets(st.integers(-500, 500)), st.sets(st.integers(-500, 500)))
def test_signature_hamming_distance_is_lower_bound_on_symmetric_difference(left, right):
    left_sig, right_sig = (
        compute_bitmap_signature(np.array(list(values), np.int64), 64)
        for values in (left, right)
    )
    assert np.bitwise_count(left_sig ^ right_sig).sum() <= len(left ^ right)


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="percentage"):
        JaccardConfig(percent=0)
