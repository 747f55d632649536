"""Tests for the line index against an in-memory reference count, including inserts and deletes."""

import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from linkloom.llm import line_dedup
from linkloom.llm.cuckoo import CuckooFilter
from linkloom.llm.line_dedup import LineIndex, LineDedupConfig, drop_repeated_lines
from tests.llm.corpora import (
    ascii_lower,
    row_multiset,
    make_documents,
    edge_case_rows,
    random_text,
)

COLUMNS = "doc_id", "text", "n_lines", "n_dropped"


def expected_dedup_rows(rows, indexed_rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in indexed_rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line, doc_id):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 40
            or len(doc_ids) < 5
            or doc_id == max(doc_ids - {None})
        )

    expected = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(line, doc_id)]
        expected[
            doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)
        ] += 1
    return expected


def make_random_rows(doc_ids, n_distinct_lines):
    rng = random.Random(doc_ids[0])
    return [
        (
            i,
            "\n".join(
                random_text(12, rng.randrange(n_distinct_lines)) for _ in range(6)
            ),
        )
        for i in doc_ids
    ]


def test_matches_reference_on_edge_cases_and_threshold_boundaries(
    spark, hot_keys, monkeypatch
):
    monkeypatch.setattr(line_dedup, "KEYS_PER_PROBE", 5)
    boundary_line = "É" + "x" * 39
    short_line = "😀" * 39
    footer = random_text(60, seed=901)
    rows = [
        (i, f"{boundary_line}\n{short_line}\n\n\t{boundary_line.upper()} \r\n")
        for i in range(5)
    ]
    rows += [
        (10 + i, f"{boundary_line.lower()}\n{boundary_line.lower()}") for i in range(4)
    ] * 2
    rows += [(100 + i, f"own {i}\n{footer}") for i in range(120)] + edge_case_rows()
    assert row_multiset(
        drop_repeated_lines(make_documents(spark, rows)), *COLUMNS
    ) == expected_dedup_rows(rows, rows)


def test_insert_resizes_filters_and_delete_reverts_insert(spark, tmp_path):
    old_rows = make_random_rows(range(20), 20)
    new_rows = make_random_rows(range(20, 200), 200)
    initial = LineIndex.empty(spark, LineDedupConfig(n_shards=2)).insert(
        make_documents(spark, old_rows)
    )
    initial.save(f"{tmp_path}/index")

    updated = LineIndex.load(spark, f"{tmp_path}/index").insert(
        make_documents(spark, new_rows + old_rows[:9])
    )
    docs = make_documents(spark, old_rows + new_rows)
    assert row_multiset(updated.clean(docs), *COLUMNS) == expected_dedup_rows(
        old_rows + new_rows, old_rows + new_rows
    )
    filter_sizes = [
        index.filters.agg(F.sum(length("content"))).first()[0]
        for index in (initial, updated)
    ]
    assert filter_sizes[0] < filter_sizes[1]

    reverted = updated.delete(
        make_documents(spark, [*new_rows, (None, None), (999, None)]).select("doc_id")
    )
    assert row_multiset(reverted.counts, "*") == row_multiset(initial.counts, "*")
    assert row_multiset(reverted.clean(docs), *COLUMNS) == expected_dedup_rows(
        old_rows + new_rows, old_rows
    )
    fingerprints = np.frombuffer(
        b"".join(row.content for row in reverted.filters.collect()), np.uint16
    )
    assert (
        np.count_nonzero(fingerprints) == initial.counts.filter("n_docs >= 5").count()
    )


def test_shard_count_scales_with_repeated_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", 30)
    old_rows = make_random_rows(range(20), 20)
    new_rows = make_random_rows(range(20, 200), 200)
    initial = LineIndex.empty(spark, LineDedupConfig(n_shards=1)).insert(
        make_documents(spark, old_rows)
    )
    updated = initial.insert(make_documents(spark, new_rows))
    key_counts = [
        np.count_nonzero(np.frombuffer(content, np.uint16))
        for _, content in updated.filters.collect()
    ]
    assert (
        initial.rule.n_shards == 1
        and len(key_counts) == updated.rule.n_shards
        and max(key_counts) <= 30
    )
    assert sum(key_counts) == updated.counts.filter("n_docs >= 5").count()

    docs = make_documents(spark, old_rows + new_rows)
    assert row_multiset(updated.clean(docs), *COLUMNS) == expected_dedup_rows(
        old_rows + new_rows, old_rows + new_rows
    )
    reverted = updated.delete(make_documents(spark, new_rows))
    assert row_multiset(reverted.clean(docs), *COLUMNS) == expected_dedup_rows(
        old_rows + new_rows, old_rows
    )


def test_empty_table(spark):
    assert drop_repeated_lines(make_documents(spark, [])).collect() == []


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 300_000)
    retained, deletable, non_members = np.split(hashes, 3)
    cuckoo_filter = CuckooFilter(bytes(CuckooFilter.of(hashes[:200_000])))
    assert (
        cuckoo_filter.might_contain(deletable).all()
        and cuckoo_filter.might_contain(non_members).mean() < 1e-3
    )
    cuckoo_filter.delete(deletable[:5000])
    assert cuckoo_filter.might_contain(retained).all()
    assert cuckoo_filter.might_contain(deletable[:5000]).mean() < 1e-3
    assert not CuckooFilter.of(hashes[:10]).insert(hashes[10:200])
