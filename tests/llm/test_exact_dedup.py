"""Tests for tree-merge exact deduplication against a dict-based reference implementation."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from linkloom.llm import exact_dedup
from linkloom.llm.exact_dedup import find_exact_duplicate_groups, drop_exact_duplicates
from tests.llm.corpora import row_multiset, make_documents, edge_case_rows

ROWS = [
    *[(doc_id, f"text {doc_id % 40}") for doc_id in range(200)],
    *[(doc_id, "the same \t\n text") for doc_id in range(200, 300)],
    (300, "the same text"),
    (301, " the same text"),
    (302, "\x0bthe\rsame  text"),
    (303, "The same text"),
    (304, "the same text"),
    *edge_case_rows(),
]


def expected_dedup_rows(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (member_id, ids[0], len(ids), not i, digest)
            for i, member_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize(("n_partitions", "fan_in"), [(1, 4), (5, 2), (17, 4)])
def test_groups_are_independent_of_partitioning_and_fan_in(
    spark, monkeypatch, n_partitions, fan_in
):
    monkeypatch.setattr(exact_dedup, "RUN_ENTRIES", 50)
    docs_df = make_documents(spark, ROWS).repartition(n_partitions)
    assert row_multiset(
        find_exact_duplicate_groups(docs_df, fan_in), "*"
    ) == expected_dedup_rows(ROWS)


def test_hash_collisions_do_not_merge_distinct_texts(spark, hot_keys, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: length(text) % 2)
    assert row_multiset(
        find_exact_duplicate_groups(make_documents(spark, ROWS)), "*"
    ) == expected_dedup_rows(ROWS)


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = make_documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert row_multiset(deduped_df, "doc_id") == Counter(
        row[:1] for row in expected_dedup_rows(ROWS) if row[3]
    )
    assert deduped_df.columns == docs_df.columns and row_multiset(
        deduped_df, "*"
    ) <= row_multiset(docs_df, "*")


def test_empty_table(spark):
    assert find_exact_duplicate_groups(make_documents(spark, [])).collect() == []
    assert drop_exact_duplicates(make_documents(spark, [])).collect() == []
