"""Test mutable tables under duplicate, late and interrupted writes."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from linkloom.runtime.workspace import create_local_table
from linkloom.sources import commits, keyed_table
from linkloom.sources.edge_table import EdgeTable
from linkloom.sources.tables import SCHEMAS
from tests.tables import timestamp_at, make_link_table

SCHEMA = "key BIGINT, value STRING"


@pytest.fixture
def table(spark, tmp_path):
    return keyed_table.MergeOnReadTable(spark, str(tmp_path), SCHEMA, ["key"])


def test_full_compaction_preserves_upserts(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_UPDATES", 2)
    expected = {}
    for step in range(5):
        rows = [(0, f"shared {step}"), (step + 1, "own")]
        table.upsert(create_local_table(spark, rows, SCHEMA))
        expected.update(rows)
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert [commit.kind for commit in table.commits.newest_first()].count("full") == 1


def test_small_upserts_do_not_rewrite_large_table(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_UPDATES", 2)
    table.replace(
        spark.range(20_000).select(col("id").alias("key"), lit("old").alias("value"))
    )
    for step in range(7):
        table.upsert(
            create_local_table(spark, [(0, f"step {step}"), (-step - 1, "new")], SCHEMA)
        )

    commit_kinds = [commit.kind for commit in table.commits.newest_first()]
    assert commit_kinds == ["folded", "update", "folded", "full"]
    assert table.read().count() == 20_007
    lookup_keys = create_local_table(
        spark, [(-1,), (0,), (0,), (1,), (20_000,)], "key BIGINT"
    )
    assert sorted(table.read_keys(lookup_keys).collect()) == [
        (-1, "new"),
        (0, "step 6"),
        (1, "old"),
    ]


def test_key_lookup_prunes_unrelated_files(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "BUCKET_ROWS", 100)
    table.replace(
        spark.range(10_000).select(col("id").alias("key"), lit("old").alias("value"))
    )
    table.upsert(create_local_table(spark, [(0, "new")], SCHEMA))
    assert table.read().columns == ["key", "value"] and table.read().count() == 10_000

    files = list(tmp_path.glob("*-full-*/*/*.parquet"))
    unrelated_files = [
        file for file in files if min(pq.read_table(file)["key"].to_pylist()) >= 10
    ]
    assert len(unrelated_files) > 0.9 * len(files)
    # Corrupt these files so that the lookup fails if it opens any of them.
    for file in unrelated_files:
        file.write_bytes(b"not a table")
    result = table.read_keys(spark.range(10).toDF("key"))
    assert sorted(result.collect()) == [
        (0, "new"),
        *[(key, "old") for key in range(1, 10)],
    ]
    assert table.read_keys(spark.range(0).toDF("key")).collect() == []


def test_versions_from_other_runs_are_never_deleted(spark, table, monkeypatch):
    df = create_local_table(spark, [(1, "value")], SCHEMA)
    table.replace(df)
    monkeypatch.setattr(commits, "_own_folders", set())
    for _ in range(4):
        table.replace(df)
    assert [commit.number for commit in table.commits.newest_first()] == [4, 3, 0]


def test_upsert_is_idempotent_per_commit_number(spark, table):
    for value in ("first", "again"):
        table.upsert(create_local_table(spark, [(1, value)], SCHEMA), 4)
    assert table.read().collect() == [(1, "first")]


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(create_local_table(spark, [(1, "before")], SCHEMA))
    failing_col = when(col("id") < 90, "partial").otherwise(
        raise_error("made-up failure")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        table.upsert(
            spark.range(100).select(col("id").alias("key"), failing_col.alias("value"))
        )
    assert table.read().collect() == [(1, "before")]
    table.upsert(create_local_table(spark, [(1, "after")], SCHEMA))
    assert table.read().collect() == [(1, "after")]


def test_stale_and_duplicate_batches_are_no_ops(spark, tmp_path):
    def make_batch(*changes):
        rows = [(*change, timestamp_at(days=1)) for change in changes]
        return create_local_table(spark, rows, SCHEMAS["link_changes"])

    edges = EdgeTable(spark, str(tmp_path))
    edges.start(make_link_table(spark, [(1, 2), (1, 2), (3, 4)]))
    newer_batch = make_batch(
        (1, 1, 2, "remove", timestamp_at(hours=2)),
        (2, 5, 6, "add", timestamp_at()),
        (3, 3, 4, "touch", timestamp_at()),
    )
    edges.merge(newer_batch)
    files_before = sorted(tmp_path.rglob("*"))

    edges.merge(make_batch((4, 1, 2, "add", timestamp_at(hours=1))))
    edges.merge(newer_batch)
    edges.start(make_link_table(spark, [(7, 8)]))
    assert sorted(tmp_path.rglob("*")) == files_before
    assert sorted(edges.links().collect()) == [(3, 4), (5, 6)]
    assert [row.change_id for row in edges.quarantine.read().collect()] == [3]
