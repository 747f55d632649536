"""Tests for substring deduplication against a brute-force count of all sliding windows."""

import random
from collections import Counter

from pyspark.sql.functions import inline, lit, pmod

from linkloom.llm import substring_dedup
from linkloom.llm.substring_dedup import drop_repeated_passages
from tests.llm.corpora import (
    row_multiset,
    make_documents,
    edge_case_rows,
    random_text,
    split_words,
)


def expected_dedup_rows(rows, window_size):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    expected = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(words))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected[doc_id, deduped_text, len(words), len(removed_positions)] += 1
    return expected


def run_substring_dedup(spark, rows, window_size):
    result_df = drop_repeated_passages(make_documents(spark, rows), window_size)
    return row_multiset(result_df, "doc_id", "text", "n_words", "n_removed")


def small_vocabulary_rows():
    """Generate texts from a vocabulary so small that their n-gram graph has many branches and cycles."""
    rng = random.Random(0)
    return [
        (seed, random_text(rng.randrange(60), seed, vocabulary=3)) for seed in range(60)
    ]


def test_matches_reference_on_edge_cases_and_window_size_boundary(spark):
    long_passage = random_text(80, 1)
    boundary_passage = random_text(35, 2)
    short_passage = random_text(34, 3)
    rows = [
        (1, f"{random_text(50, 4)} {long_passage} {random_text(50, 5)}"),
        (2, long_passage.replace(" ", "\t\n ")),
        (3, f"a {boundary_passage} b {boundary_passage} c"),
        (4, f"d {short_passage} e {short_passage} f"),
        (5, "again " * 36),
        (6, "once " * 35),
        (7, long_passage.upper()),
        *edge_case_rows(),
    ]
    assert run_substring_dedup(spark, rows, 35) == expected_dedup_rows(rows, 35)


def test_matches_reference_on_branching_graph_with_hot_keys(spark, hot_keys):
    shared_passage_rows = [
        (100 + seed, f"{random_text(5, seed)} {random_text(12, 999)} end{seed}")
        for seed in range(150)
    ]
    rows = small_vocabulary_rows() + shared_passage_rows
    assert run_substring_dedup(spark, rows, 9) == expected_dedup_rows(rows, 9)


def test_edge_hash_collisions_are_resolved_by_comparing_words(spark, monkeypatch):
    original_edges = substring_dedup._edges
    colliding_hashes = {name: pmod(name, lit(1000)) for name in ("edge", "next")}
    monkeypatch.setattr(
        substring_dedup,
        "_edges",
        lambda *args: original_edges(*args).withColumns(colliding_hashes),
    )
    assert run_substring_dedup(
        spark, small_vocabulary_rows(), 9
    ) == expected_dedup_rows(small_vocabulary_rows(), 9)


def test_long_duplicate_passage_is_merged_into_one_span(spark):
    rows = [(1, f"a b {random_text(500, 1)} c"), (2, f"{random_text(500, 1)} d")]
    result_df = drop_repeated_passages(make_documents(spark, rows)).select(
        "doc_id", inline("spans")
    )
    assert row_multiset(result_df, "*") == {(1, 2, 502): 1, (2, 0, 500): 1}


def test_empty_table(spark):
    assert not run_substring_dedup(spark, [], 35)
